"""Readers for the delivered feeds.

Feed tables are one Parquet dataset per feed with every value as text plus ``extraction_date``;
delivered CSV files are read with a fixed positional schema.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.functions.text import csv_int, empty_to_null
from feedcheck.sources.csv_lines import DATE_IN_NAME
from feedcheck.sources.schemas import BOOKING_FIELDS


ROWS_PER_TASK = 500_000  # rows that a task may hold at once, whatever a feed's size


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet scan of one named table in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def booking_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "booking_feed")


def cancellation_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cancellation_feed")


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")


def spread_small_scan(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan that would leave more than half of the cluster's task slots idle.

    Cleansing is CPU-bound (pattern checks and date parsing per value); a feed stored as one
    large row group would otherwise run on a single core. Inputs with enough splits, as any
    large feed has, pass through without a shuffle, which costs more than a few idle slots. Round-robin repartitioning sorts rows before
    distributing them, so a retried task sees the same rows and row keys stay stable.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def tasks_for(feed: DataFrame) -> int:
    """How many tasks must share a feed's rows so that none holds more than ROWS_PER_TASK; Parquet footers give the count.

    Scans and shuffles left to Spark have a fixed number of tasks or of compressed bytes, so that one that keeps its
    rows in memory, to count or sort them, needs more of it the larger the feed is.
    """
    return max(feed.sparkSession.sparkContext.defaultParallelism, math.ceil(feed.count() / ROWS_PER_TASK))


def as_delivered_bookings(feed: DataFrame, *keep: str) -> DataFrame:
    """Booking rows as the cleansing job receives them from a delivered CSV file.

    All six columns stay text; an empty cell reads as NULL. ``keep`` names columns passed through.
    """
    return feed.select(*[empty_to_null(F.col(c)).alias(c) for c in BOOKING_FIELDS], "extraction_date", *keep)


def as_delivered_cancellations(feed: DataFrame, *keep: str) -> DataFrame:
    """Terms rows as read through the delivery file's schema: text id, int code, text deadline.

    A code that is not a plain digit string in 32-bit range reads as NULL.
    """
    return feed.select(
        empty_to_null(F.col("bookingid")).alias("bookingid"),
        csv_int(F.col("cancellation_type")).alias("cancellation_type"),
        empty_to_null(F.col("enddate")).alias("enddate"),
        "extraction_date",
        *keep,
    )


def csv_deliveries(spark: SparkSession, path: str, schema: T.StructType, line_separator: str | None = None) -> DataFrame:
    """All CSV files below a folder, cells bound by position, with the delivery date that each file's path names last.

    Every file's first line is its header. Short rows are padded with NULL, extra cells dropped, and an unreadable cell
    becomes NULL; blank lines are no rows. Lines end with a line feed, with or without carriage return, or else with
    ``line_separator``, which lets cells hold line feeds.
    """
    reader = spark.read if line_separator is None else spark.read.option("lineSep", line_separator)
    rows = (reader.schema(schema).option("header", True).option("enforceSchema", True).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", True).csv(path))
    date = F.regexp_extract("_metadata.file_path", ".*" + DATE_IN_NAME, 1)
    return rows.select(*schema.fieldNames(), F.nullif(date, F.lit("")).alias("extraction_date")).where("extraction_date is not null")
