"""The four panel tables: declared schemas and readers that bind columns by name.

``load_raw`` returns a table exactly as stored (for profiling and schema checks); ``load_typed``
selects the declared columns by name and casts them to their declared types, so a file with extra
or reordered columns still feeds the jobs correctly.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Daily history, one row per store and day as loaded, with every re-send and correction.
STORE_DAYS_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("date", DateType()),
        StructField("sales", LongType()),
        StructField("customers", LongType()),
        StructField("open", IntegerType()),
        StructField("promo", IntegerType()),
        StructField("state_holiday", StringType()),
        StructField("school_holiday", IntegerType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# Forecast horizon: the days to predict; customers is unknown ahead of time.
HORIZON_DAYS_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("date", DateType()),
        StructField("customers", LongType()),
        StructField("open", IntegerType()),
        StructField("promo", IntegerType()),
        StructField("state_holiday", StringType()),
        StructField("school_holiday", IntegerType()),
    ]
)

# Store attributes, about one row per store.
STORE_META_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("store_type", StringType()),
        StructField("assortment", StringType()),
        StructField("competition_distance", DoubleType()),
    ]
)

# Raw CSV deliveries, one row per line of a delivered file.
FEED_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

SCHEMAS = {
    "store_days": STORE_DAYS_SCHEMA,
    "horizon_days": HORIZON_DAYS_SCHEMA,
    "store_meta": STORE_META_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(base_dir, f"{name}.{fmt}")


def load_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table as stored, all columns, no casts."""
    return spark.read.parquet(table_path(base_dir, name))


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_typed(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the four panel tables with its declared columns and types.

    ``fmt="csv"`` reads ``<name>.csv`` (a file or a folder of files with a header), binding columns
    by header name and turning the usual missing-value tokens into NULL.
    """
    if fmt == "csv":
        from panelprep.sources.csv import read_csv

        return read_csv(spark, table_path(base_dir, name, "csv"), SCHEMAS[name])
    return typed(load_raw(spark, base_dir, name), SCHEMAS[name])


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One of the panel tables as a file stream with its declared schema.

    A table stored as a folder of Parquet files streams the files as they appear. A table stored
    as one local file is streamed from its folder, filtered to that file name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
