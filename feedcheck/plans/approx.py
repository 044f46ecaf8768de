"""Approximate reports with stated error, for when exact distinct counts or sorts cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.functions.timestamps import utc_day_text
from feedcheck.plans import analytics, cleansing, history

# HyperLogLog++ relative standard deviation; 5% allowed error is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


# Values counted at once per task for heavy hitters: counts are off by 0.03% of all rows at most.
ITEMS_TRACKED = 16_384


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values that hold at least `share` of all rows, with their approximate number, in one pass of bounded memory."""
    most = int(1 / share) + 1
    found = df.agg(F.count(F.lit(1)).alias("n"), F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(ITEMS_TRACKED)).alias("top"))
    items = found.select("n", F.inline("top")).where(F.col("count") >= share * F.col("n"))
    return items.select(F.col("item").alias(column), F.col("count").cast("double").alias("approx_rows"))


# Below this estimate a day is counted exactly: Spark's sketch has no sparse mode, so two ids
# sharing a register already cost 10% on a day with ten bookings.
EXACT_BELOW = 2000


def approx_distinct_per_day_frame(clean: DataFrame) -> DataFrame:
    """Distinct booking ids per UTC booking day: a HyperLogLog++ sketch per day, replaced by an
    exact count for days small enough that a single hash collision would matter.

    The exact pass reads only rows of small days (a semi-join on a broadcast list of days,
    bounded by the calendar), so its cost is bounded by EXACT_BELOW per day. Days and ids are stored
    in between, since cleansing the rows twice would cost far more.
    """
    days = clean.select(utc_day_text(F.col("booking_date")).alias("date"), "booking_id").checkpoint()
    sketched = days.groupBy("date").agg(F.approx_count_distinct("booking_id", DISTINCT_RSD).alias("estimate"))
    small = sketched.where(F.col("estimate") < EXACT_BELOW).select("date")
    exact = (days.join(F.broadcast(small), "date", "left_semi").groupBy("date")
             .agg(F.countDistinct("booking_id").alias("exact")))
    return (sketched.join(exact, "date", "left")
            .select("date", F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("approx_bookings")))


def approx_lead_time_quantiles_frame(current: DataFrame) -> DataFrame:
    lead = analytics.lead_days(current)
    q = F.percentile_approx(lead, [0.5, 0.9], QUANTILE_ACCURACY)
    return (current.groupBy("destination").agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
            .select("destination", "bookings", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def approx_distinct_bookings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_per_day_frame(cleansing.clean_bookings_frame(spark, tables_dir))


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_lead_time_quantiles_frame(history.current_frame(spark, tables_dir))


def approx_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations with at least 1% of clean booking rows, from one bounded summary."""
    return heavy_hitters(cleansing.clean_bookings_frame(spark, tables_dir).select("destination"), "destination", 0.01)
