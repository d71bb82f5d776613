"""CSV files with a header: read binding columns by name, write as a folder of part files.

Reading takes every field as text first and then casts it, so columns are found by their header
name (never by position), the usual missing-value tokens become NULL, and an integer flag written
``1.0`` still reads as 1. Text is kept exactly: leading and trailing spaces are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelprep.functions.columns import NULL_TOKENS
from panelprep.session import stored

DATE_FORMAT = "yyyy-MM-dd"
# Microsecond timestamps with their offset, so a written file reads back to the same instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    # a quote inside a quoted field is doubled, so backslashes are ordinary characters
    "escape": '"',
}

# Quoted fields may hold line breaks, so a written file is read back by one task and has to stay small.
FILE_ROWS = 1_000_000

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _null_tokens(c: Column) -> Column:
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _cast_text(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, DateType):
        return F.try_to_timestamp(c, F.lit(DATE_FORMAT)).cast("date")
    if isinstance(dtype, TimestampType):
        return F.coalesce(F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)), c.try_cast("timestamp"))
    trimmed = F.trim(c)
    if isinstance(dtype, _INTEGRAL):
        # a whole number written with a zero fraction (1.0) is still that whole number
        whole = F.regexp_replace(trimmed, r"^([+-]?\d+)\.0*$", "$1")
        return whole.try_cast(dtype)
    return trimmed.try_cast(dtype)


def _file_headers(lines: DataFrame) -> DataFrame:
    """The first line of each file, as ``(header_file, header)``."""
    numbered = lines.where(F.col("at") == 0).withColumn("order", F.monotonically_increasing_id())
    return numbered.groupBy(F.col("file").alias("header_file")).agg(F.min_by("value", "order").alias("header"))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file, or a folder of them, each with a header.

    With a schema, each schema column is taken by its name in the header of its own file, so files may
    order their columns differently: every line meets the header of the file it comes from. Missing-value
    tokens become NULL and the text is cast to the declared type; a value that does not parse, such as an
    impossible date, fails the read and is named in the error. A schema column absent from a header comes
    back as NULL. Blank lines and repeated header lines are skipped; a field may hold commas and quotes, but no
    line break. Without a schema, types are inferred over the whole input.
    """
    if schema is None:
        return spark.read.options(**_TEXT_OPTIONS).option("inferSchema", "true").csv(path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value"
    )
    headers = stored(_file_headers(lines), "headers")
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    fields = StructType([StructField(f"f{i}", StringType()) for i in range(width)])

    def split(text: Column) -> Column:
        parts = F.from_csv(text, fields.simpleString()[7:-1].replace(":", " "), {k: v for k, v in _TEXT_OPTIONS.items() if k != "header"})
        return F.array(*[parts[name] for name in fields.names])

    headers = headers.select("header_file", "header", split(F.regexp_replace("header", "^\ufeff", "")).alias("names"))
    rows = lines.join(headers, F.col("file") == F.col("header_file")).where((F.col("value") != F.col("header")) & (F.trim("value") != ""))
    return _typed(rows.select("names", split(F.col("value")).alias("values")), schema)


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """The schema's columns from arrays of header ``names`` and field ``values``."""
    cols = []
    for field in schema.fields:
        text = _null_tokens(F.get("values", F.array_position("names", F.lit(field.name)).cast("int") - 1))
        wrong = F.raise_error(F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "), text))
        value = F.coalesce(_cast_text(text, field.dataType), F.when(text.isNotNull(), wrong).cast(field.dataType))
        cols.append(value.alias(field.name))
    return rows.select(cols)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output at ``path``.

    Executors write their part files in parallel; Spark commits the folder only when every task
    has succeeded, so a rerun after a stop rewrites the same output. No part file holds more than
    ``FILE_ROWS`` rows. Rows are sorted only when ``order_by`` is given.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).options(**_TEXT_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by ``write_csv`` with the schema it was written with.

    Text comes back exactly, line breaks and quotes included, and empty text stays apart from NULL.
    """
    # NULL is written as nothing at all; naming another mark for it here keeps "" an empty text
    exact = {"multiLine": "true", "nullValue": "\0"}
    return spark.read.options(**_TEXT_OPTIONS, **exact).schema(schema).csv(path)
