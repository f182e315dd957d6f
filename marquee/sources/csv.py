"""CSV reading and writing that keeps every value.

Spark's CSV writer trims values and escapes quotes with a backslash by
default.  These helpers quote with double quotes, double quotes inside
values, keep leading and trailing spaces, write UTF-8 with a header and read
back with an explicit schema, so commas in money and addresses, quotes,
tabs, non-Latin letters and the empty string against NULL all survive.

Two NULL conventions are offered.  Deliveries from outside use the common
one, an empty field is NULL.  Files this package writes for itself mark NULL
with ``\\N`` so that an empty string (written as ``""``) stays an empty
string on the way back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quoteAll": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}

# Marker of NULL in files that must keep NULL and the empty string apart.
NULL_MARKER = "\\N"
ROUND_TRIP_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARKER}


# How a backslash, a line feed and a carriage return are written in files that must keep them.
ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _texts(df: DataFrame, pairs) -> DataFrame:
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            text = F.col(f"`{field.name}`")
            for old, new in pairs:
                text = F.replace(text, F.lit(old), F.lit(new))
            df = df.withColumn(field.name, text)
    return df


def escaped(df: DataFrame) -> DataFrame:
    """Text columns without line breaks, so that each row is one line and no text equals the NULL marker."""
    return _texts(df, ESCAPES)


def unescaped(df: DataFrame) -> DataFrame:
    return _texts(df, [(new, old) for old, new in reversed(ESCAPES)])


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
              partition_by: str | None = None, options: dict[str, str] = ROUND_TRIP_OPTIONS) -> bool:
    """Write ``df`` as CSV files with a header; returns False (and writes nothing) for empty input.

    ``single_file`` funnels every row through one task; use it only for small outputs.
    """
    if df.isEmpty():
        return False
    df = escaped(df) if options.get("nullValue") == NULL_MARKER else df
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).options(**{k: v for k, v in options.items() if k != "mode"})
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             options: dict[str, str] = ROUND_TRIP_OPTIONS) -> DataFrame:
    """Read CSV files with an explicit schema (no inference)."""
    rows = spark.read.schema(schema).options(**options).csv(path)
    return unescaped(rows) if options.get("nullValue") == NULL_MARKER else rows


def stream_csv_writer(stream: DataFrame, options: dict[str, str] = ROUND_TRIP_OPTIONS):
    """A CSV ``writeStream`` with the same quoting and space rules."""
    rows = escaped(stream) if options.get("nullValue") == NULL_MARKER else stream
    return rows.writeStream.format("csv").options(
        **{k: v for k, v in options.items() if k != "mode"})
