"""Text rules for ledger columns: missing-value tokens and tag presence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a ledger export writes for "no value": the empty string and the
# missing-value tokens of common CSV readers, matched exactly (case-sensitive,
# untrimmed).
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A character that is not Unicode white space (tab, no-break space and the
# other spacing characters all count as white space).
_VISIBLE = r"(?U)\S"


def na_to_null(c: Column) -> Column:
    """The value, or null when it is a missing-value token."""
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_present(c: Column) -> Column:
    """True when a tag value is usable for charge-back.

    A tag is missing when it is null, a missing-value token or holds no
    visible character. Never null.
    """
    return F.coalesce(~c.isin(*NA_TOKENS) & c.rlike(_VISIBLE), F.lit(False))


def or_nan(c: Column) -> Column:
    """The value for display, with a missing one printed as ``nan``."""
    return F.coalesce(na_to_null(c), F.lit("nan"))


def visible_text(c: Column) -> Column:
    """A usable tag value without white space around it; null when the tag is missing."""
    return F.when(is_present(c), F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
