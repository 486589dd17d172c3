"""Landing tables: raw inputs as the ingestion jobs receive them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.specs import STORED_NAMES, UNPARSED, TableSpec


def landing_path(prefix: str, table: TableSpec | str, fmt: str = "parquet") -> str:
    """``<prefix>/<stem>.<fmt>`` for a table spec or a bare file stem."""
    stem = table.stem if isinstance(table, TableSpec) else table
    return f"{prefix.rstrip('/')}/{stem}.{fmt}"


def read_landing(
    spark: SparkSession,
    prefix: str,
    table: TableSpec | str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    infer: bool = False,
    multi_line: bool = False,
    keep_unparsed: bool = False,
) -> DataFrame:
    """Reads one landing table from a local or object-store prefix.

    The stored columns are kept as they are, order included, so a file that
    lost or gained columns shows it and the width check can catch it; only
    ``2B`` and ``3B`` are renamed to ``doubles`` and ``triples``. With a spec
    (or an explicit ``schema``) each stored column that the schema declares
    gets the declared type, and a value that does not parse becomes null. With
    ``keep_unparsed`` such values are listed as ``column=value`` in the extra
    column ``_unparsed`` (null where all parsed), which is there only if some
    column needed parsing. With ``infer``, CSV types are inferred in an extra
    pass instead.

    In CSV files an empty field is null and a quoted empty one is empty text.
    Fields that hold line breaks need ``multi_line``, which keeps Spark from
    splitting files over tasks.
    """
    if schema is None and isinstance(table, TableSpec) and not infer:
        schema = table.schema
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(
            header=True, enforceSchema=False, inferSchema=schema is None, multiLine=multi_line,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="\0",
        )
    df = reader.load(landing_path(prefix, table, fmt))
    df = df.withColumnsRenamed({old: new for old, new in STORED_NAMES.items() if new not in df.columns})
    if schema is None:
        return df
    want = {f.name: f.dataType for f in schema.fields}
    parsed = {c: F.col(c).try_cast(want[c]) for c in df.columns if c in want and df.schema[c].dataType != want[c]}
    cols = [parsed[c].alias(c) if c in parsed else F.col(c) for c in df.columns]
    if keep_unparsed and parsed:
        failed = [
            F.when(value.isNull() & (F.trim(F.col(c).cast("string")) != ""), F.concat(F.lit(f"{c}="), F.col(c).cast("string")))
            for c, value in parsed.items()
        ]
        found = F.array_compact(F.array(*failed))
        cols.append(F.when(F.size(found) > 0, found).alias(UNPARSED))
    return df.select(*cols)


def csv_stream(spark: SparkSession, source: str, schema: T.StructType, options: dict | None = None) -> DataFrame:
    """CSV files with header lines arriving in ``source``, as a stream with ``schema``.

    Files hold the columns in the order of ``schema``, each file under its declared
    or its stored names (``2B`` for ``doubles``); trailing columns may be missing.
    A header line in another order stops the stream with the file's name, rather
    than filling the wrong columns. Values that do not parse are null. An empty
    field is null and a quoted empty one is empty text.

    Spark hands parts of a file to different tasks, so header lines are recognised
    wherever they turn up instead of being looked up once per file.
    """
    names = schema.fieldNames()
    stored = {new: old for old, new in STORED_NAMES.items()}
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    lines = spark.readStream.schema(text).options(
        header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="\0", **(options or {})
    ).csv(source)
    heads = [F.coalesce(F.col(n).isin(n, stored.get(n, n)), F.lit(i > 0)) for i, n in enumerate(names)]
    in_order = reduce(lambda a, b: a & b, heads)
    known = F.array(*map(F.lit, {*names, *STORED_NAMES}))
    header = F.forall(F.array(*names), lambda value: value.isNull() | F.array_contains(known, value)) & F.col(names[0]).isNotNull()
    misplaced = F.raise_error(F.concat(F.lit("columns in another order than declared: "), F.col("_metadata.file_path")))
    data = F.when(~header, True).when(in_order, False).otherwise(misplaced.cast("boolean"))
    return lines.where(data).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
