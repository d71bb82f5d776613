"""Parse raw CSV delivery lines into typed history rows, with a reason for every bad line.

Deliveries arrive as a table of text lines: ``(line_id, file_name, line_no, line, received_at)``.
Line 1 of each file is its header, and the header decides which field is which: senders use
different column orders, so fields bind by header name, never by position.

The whole parse is Spark SQL expressions. Data lines meet their file's header in one equi-join on
``file_name`` (one header row per file), so the work spreads over files and no file, however many
lines it has, needs to fit in one task's memory beyond its own lines.

Rules:

* one leading byte-order mark is removed from line 1, one trailing carriage return from every line;
* lines that are empty after that are skipped;
* fields split on commas; a field wholly inside double quotes loses them;
* a field equal to one of ``NULL_TOKENS`` (exact case, no padding) is NULL; other numeric fields are trimmed of spaces;
* a data line is rejected, with the first reason that applies, for ``field_count`` (a field count
  other than the header's), ``missing_key`` (no store_id or date), ``bad_date`` (not a valid
  ``yyyy-MM-dd`` calendar date) or ``bad_number`` (sales or customers not plain digits, a flag not
  0, 1, 0.0 or 1.0, a distance not digits with an optional decimal part).

The same rules read the other files a chain delivers, the plan of coming days and the store attributes,
which differ only in their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from panelprep.functions.columns import NULL_TOKENS

# The eight data columns a delivery carries, in the order of the typed output.
FEED_COLUMNS = ["store_id", "date", "sales", "customers", "open", "promo", "state_holiday", "school_holiday"]
HORIZON_COLUMNS = ["store_id", "date", "customers", "open", "promo", "state_holiday", "school_holiday"]
STORE_COLUMNS = ["store_id", "store_type", "assortment", "competition_distance"]
_COUNTS = ["sales", "customers"]
_DISTANCES = ["competition_distance"]
_FLAGS = ["open", "promo", "school_holiday"]
_FLAG_VALUES = ["0", "1", "0.0", "1.0"]

# Reasons a data line is quarantined, in the order they are checked.
REASONS = ["field_count", "missing_key", "bad_date", "bad_number"]

ACCEPTED_COLUMNS = ["file_name", "line_no", *FEED_COLUMNS, "received_at"]
REJECT_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]

# Typed rows of accepted lines.
ACCEPTED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("store_id", StringType()),
        StructField("date", DateType()),
        StructField("sales", LongType()),
        StructField("customers", LongType()),
        StructField("open", IntegerType()),
        StructField("promo", IntegerType()),
        StructField("state_holiday", StringType()),
        StructField("school_holiday", IntegerType()),
        StructField("received_at", TimestampType()),
    ]
)

# Quarantined lines with the first reason they fail.
REJECT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)

_BOM = "\ufeff"  # byte-order mark some senders put before the header


def _split_fields(text: Column) -> Column:
    """Comma-separated fields; a field wholly inside double quotes loses them."""
    return F.transform(
        F.split(text, ",", -1),
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'), f.substr(F.lit(2), F.length(f) - 2)
        ).otherwise(f),
    )


def _null_token(c: Column) -> Column:
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without BOM on line 1 and one trailing CR) and ``kind``."""
    no_cr = F.regexp_replace(F.col("line"), "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^" + _BOM, "")).otherwise(no_cr)
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(text == "", F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    return lines.withColumn("text", text).withColumn("kind", kind)


def file_headers(cleaned: DataFrame, file_keys: list[str] | None = None) -> DataFrame:
    """One row per file: its header field names."""
    return cleaned.where(F.col("kind") == "header").select(
        *(file_keys or ["file_name"]), _split_fields(F.col("text")).alias("header")
    )


def _typed_field(name: str, raw: Column) -> Column:
    """The value of a field, NULL where its text does not fit the column."""
    number = F.trim(raw)
    if name == "date":
        day = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date")
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}\z"), day)
    if name in _COUNTS:
        return F.when(number.rlike(r"^[0-9]+\z"), number.try_cast("bigint"))
    if name in _FLAGS:
        return F.when(number.isin(_FLAG_VALUES), number.try_cast("double").cast("int"))
    if name in _DISTANCES:
        return F.when(number.rlike(r"^[0-9]+(\.[0-9]+)?\z"), number.try_cast("double"))
    return raw


def bind_and_validate(data: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Typed fields and the first failing reason for data lines joined to their ``header``.

    ``data`` carries ``text`` and ``header`` (NULL when the file's header is unknown, which counts
    as a field-count mismatch). A padded missing-value token is no missing value: it makes a bad number
    or a bad date.
    """
    fields = _split_fields(F.col("text"))
    raw = {
        name: _null_token(F.get(fields, F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)) for name in columns
    }
    bound = data.withColumn("fields", fields).select("*", *[raw[n].alias(f"_raw_{n}") for n in columns])
    r = {n: F.col(f"_raw_{n}") for n in columns}
    value = {n: _typed_field(n, r[n]) for n in columns}

    no_key, bad_number = F.lit(False), F.lit(False)
    for n in columns:
        if n in ("store_id", "date"):
            no_key = no_key | r[n].isNull()
        elif n in _COUNTS + _FLAGS + _DISTANCES:
            bad_number = bad_number | (r[n].isNotNull() & value[n].isNull())
    reason = F.when(F.col("header").isNull() | (F.size("fields") != F.size("header")), F.lit("field_count")).when(
        no_key, F.lit("missing_key")
    )
    if "date" in columns:
        reason = reason.when(value["date"].isNull(), F.lit("bad_date"))
    reason = reason.when(bad_number, F.lit("bad_number"))
    keep = [c for c in data.columns if c != "header"]
    return bound.select(*keep, *[value[n].alias(n) for n in columns], reason.alias("reason"))


def parse_feed(lines: DataFrame, columns: list[str] = FEED_COLUMNS, file_keys: list[str] | None = None) -> DataFrame:
    """Classify and parse every delivered line.

    Returns the input columns plus ``kind`` ('header', 'blank' or 'data'), the typed data ``columns``
    and ``reason`` (NULL for an accepted data line and for headers and blank lines). ``file_keys`` tell
    one file from another: its name, or name and arrival where files come again under their name.
    """
    cleaned = clean_lines(lines)
    headers = file_headers(cleaned, file_keys)
    data = cleaned.where(F.col("kind") == "data").join(headers, file_keys or ["file_name"], "left")
    parsed = bind_and_validate(data, columns)
    others = cleaned.where(F.col("kind") != "data").select(
        *cleaned.columns,
        *[F.lit(None).cast(parsed.schema[n].dataType).alias(n) for n in columns],
        F.lit(None).cast("string").alias("reason"),
    )
    return parsed.select(others.columns).unionByName(others)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed history rows of the accepted data lines."""
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull()).select(ACCEPTED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every rejected data line with its stored text and first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(REJECT_COLUMNS)
