"""Web captures that say "not modified", completed from earlier ones.

A crawler that asks for a page again may get the answer that nothing changed
(status 304). Such a revisit has no content; its record is completed from the
latest earlier full response of the same address, if the validators of both
agree. The headers the server sent with the revisit replace the stored ones,
except those that describe the content.

The as-of join never sorts all captures of an address together: captures are
ordered within one hour, and for each hour only its last full response is
carried on to later hours. Content moves once, for the responses in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that describe the stored content or one connection; a revisit doesn't change them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """An address with scheme and host in lower case, without user, default port and fragment."""
    parts = r"^([a-zA-Z][a-zA-Z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::([0-9]*))?([^?#]*)(\?[^#]*)?"
    scheme, host, port, path, query = (F.regexp_extract(url, parts, i) for i in range(1, 6))
    scheme = F.lower(scheme)
    usual = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    whole = F.concat(
        scheme, F.lit("://"), F.lower(host), F.when(usual, "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/").otherwise(path), query,
    )
    return F.when(url.rlike(parts), whole).otherwise(F.regexp_replace(url, "#.*$", ""))


def named_in_lower_case(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ only in case the last in order stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"])
    return F.coalesce(F.map_from_arrays(names, last), F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, sent: Column) -> Column:
    """Stored headers with those of a revisit that may replace them."""
    updates = F.map_filter(sent, lambda name, _: ~name.isin(*KEPT_HEADERS))
    rest = F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name))
    return F.map_concat(rest, updates)


def differs(stored: Column, sent: Column) -> Column:
    """Whether both sides state a validator and disagree."""
    return F.coalesce(stored != sent, F.lit(False))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit of ``captures`` with the full response it stands for.

    ``captures`` has ``capture_id`` (unique), ``url``, ``fetched_at``,
    ``status``, ``headers`` (a map) and ``content``; other columns are not read.
    Responses with status 200 are full; those with 304 are revisits.

    Columns: ``capture_id``, ``url`` in canonical form, ``fetched_at``;
    ``response_id`` of the latest full response fetched before, the larger id if
    several share that time; ``outcome``: ``resolved``, ``changed`` when entity
    tag or, without one on both sides, modification date differ, or ``missing``
    without an earlier response or when address or time are null; the merged
    ``headers`` and the ``content``, null unless resolved.
    """
    heads = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("url"), "fetched_at", "status",
        named_in_lower_case(F.col("headers")).alias("headers"), F.date_trunc("hour", "fetched_at").alias("hour"),
    )
    full = F.when(F.col("status") == 200, F.struct("fetched_at", "capture_id"))
    times = heads.where("status in (200, 304) and url is not null and fetched_at is not null").select(
        "capture_id", "url", "fetched_at", "status", "hour", full.alias("full")
    )
    before = Window.partitionBy("url", "hour").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    within = times.withColumn("same_hour", F.max("full").over(before)).where("status = 304")
    hours = times.groupBy("url", "hour").agg(F.max("full").alias("last"))
    earlier = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url", "hour", F.max("last").over(earlier).alias("carried"))
    matched = within.join(carried, ["url", "hour"]).select(
        "capture_id", F.coalesce("same_hour", "carried")["capture_id"].alias("response_id")
    )
    revisits = heads.where("status = 304").drop("status", "hour").join(matched, "capture_id", "left")
    responses = captures.where("status = 200").select(
        F.col("capture_id").alias("response_id"), named_in_lower_case(F.col("headers")).alias("stored"), F.col("content").alias("kept")
    )
    both = revisits.join(responses, "response_id", "left")
    tags = [F.regexp_replace(F.col(side)["etag"], "^W/", "") for side in ("stored", "headers")]
    dates = [F.col(side)["last-modified"] for side in ("stored", "headers")]
    changed = F.when(tags[0].isNotNull() & tags[1].isNotNull(), differs(*tags)).otherwise(differs(*dates))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    done = both.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return done.select(
        "capture_id", "url", "fetched_at", "response_id", "outcome",
        F.when(resolved, merged_headers(F.col("stored"), F.col("headers"))).alias("headers"),
        F.when(resolved, F.col("kept")).alias("content"),
    )
