"""What was known, open or under way on each day, from events and running sums.

A booking, right or trip gives one event where it starts and one where it ends, however long it lasts. Days between
events are filled only after counting, so a deadline far away costs nothing per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.functions.codes import CANCELLABLE_LABELS, cancellation_label
from feedcheck.functions.timestamps import utc_date
from feedcheck.operators import latest
from feedcheck.plans import cleansing, history
from feedcheck.sources import storage


def flat_booking_history_frame(clean: DataFrame, clean_terms: DataFrame) -> DataFrame:
    """One row per booking and longest run of deliveries over which booking and terms stay the same.

    Each delivery gives at most one version of the booking and one of its terms; both hold until the next one.
    """
    versions = latest.version_per_date(clean, "booking_id", "extraction_date", history.BOOKING_VERSION)
    terms = latest.version_per_date(clean_terms, "booking_id", "extraction_date", history.TERMS_VERSION)
    none = lambda rows, name: F.lit(None).cast(rows.select(name).schema[0].dataType)
    versions = versions.select("booking_id", "extraction_date", F.struct(*history.BOOKING_VERSION).alias("version"))
    terms = terms.select("booking_id", "extraction_date", F.struct(F.col("end_date"), cancellation_label(F.col("cancellation_code")).alias("label")).alias("terms"))
    events = versions.withColumn("terms", none(terms, "terms")).unionByName(terms.withColumn("version", none(versions, "version")))
    per_date = events.groupBy("booking_id", "extraction_date").agg(F.max("version").alias("version"), F.max("terms").alias("terms"))
    by_date = Window.partitionBy("booking_id").orderBy("extraction_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = per_date.select("booking_id", "extraction_date", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("version", "terms")])
    state = F.struct("version", F.struct(F.col("terms.end_date").alias("end_date"), F.coalesce("terms.label", F.lit("not-cancellable")).alias("label")).alias("terms"))
    states = known.where("version is not null").select("booking_id", "extraction_date", state.alias("state"))
    new = states.withColumn("before", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("before")))
    return new.select(
        "booking_id", *[F.col(f"state.version.{c}").alias(c) for c in history.BOOKING_COLUMNS[1:]],
        F.col("state.terms.end_date").alias("cancellation_end_date"), F.col("state.terms.label").alias("cancellation_type"),
        F.col("extraction_date").alias("valid_from"), F.lead("extraction_date").over(by_date).alias("valid_to"))


def trips_under_way_frame(current: DataFrame) -> DataFrame:
    """Per destination and day on which trips begin or end: how many do, and how many are under way from then on."""
    start, end = utc_date(F.col("departure_date")), utc_date(F.col("arrival_date"))
    event = lambda day, starting: F.struct(day.alias("day"), F.lit(starting).alias("starting"), F.lit(1 - starting).alias("ending"))
    events = current.where(end > start).select("destination", F.inline(F.array(event(start, 1), event(end, 0))))
    days = events.groupBy("destination", "day").agg(F.sum("starting").alias("starting"), F.sum("ending").alias("ending"))
    so_far = Window.partitionBy("destination").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = F.sum(F.col("starting") - F.col("ending")).over(so_far)
    return days.select("destination", F.col("day").cast("string").alias("date"), "starting", "ending", under_way.alias("under_way"))


def open_cancellations_frame(flat_current: DataFrame) -> DataFrame:
    """Per day: bookings that could still be cancelled at its start (00:00 UTC), free or for a fee."""
    day = lambda c: utc_date(F.col(c))
    later = lambda c: F.date_add(day(c), F.when(F.pmod(F.unix_micros(c), F.lit(86_400_000_000)) == 0, 0).otherwise(1))  # first day start not before
    first, last = later("booking_date"), F.least(day("cancellation_end_date"), F.date_sub(later("departure_date"), 1))
    lasting = flat_current.where(F.col("cancellation_type").isin(*CANCELLABLE_LABELS)).select("cancellation_type", first.alias("first"), last.alias("last")).where("first <= last")
    event = lambda at, change: F.struct(at.alias("day"), F.lit(change).alias("change"))
    events = lasting.select("cancellation_type", F.inline(F.array(event(F.col("first"), 1), event(F.date_add("last", 1), -1))))
    change = lambda label: F.sum(F.when(F.col("cancellation_type") == label, F.col("change")).otherwise(0)).alias(label)
    days = events.groupBy("day").agg(*map(change, CANCELLABLE_LABELS))
    by_day = Window.orderBy("day")  # one row per day with a change
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = days.select("day", F.lead("day").over(by_day).alias("next"), *[F.sum(x).over(so_far).alias(x) for x in CANCELLABLE_LABELS])
    runs = runs.withColumn("total", sum(map(F.col, CANCELLABLE_LABELS))).where("total > 0")
    filled = runs.withColumn("day", F.explode(F.sequence("day", F.date_sub("next", 1))))
    return filled.select(F.col("day").cast("string").alias("date"), *CANCELLABLE_LABELS, "total")


# ---------------------------------------------------------------- jobs

def flat_booking_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled flat table's history with validity intervals, stored as Parquet."""
    path = out_dir or storage.new_run_dir(spark, "flat_booking_history")
    flat_booking_history_frame(cleansing.clean_bookings_frame(spark, tables_dir), cleansing.clean_cancellations_frame(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_under_way_frame(history.current_frame(spark, tables_dir))


def open_cancellations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_cancellations_frame(history.flat_current_frame(spark, tables_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (
  SELECT destination, CAST(departure_date AS DATE) AS first, CAST(arrival_date AS DATE) AS last
  FROM ({history.CURRENT_BOOKINGS_SQL}) WHERE CAST(arrival_date AS DATE) > CAST(departure_date AS DATE)),
days AS (SELECT destination, first AS day FROM trips UNION SELECT destination, last FROM trips)
SELECT d.destination, strftime(d.day, '%Y-%m-%d') AS date, count(*) FILTER (WHERE first = day) AS starting,
       count(*) FILTER (WHERE last = day) AS ending, count(*) FILTER (WHERE first <= day AND day < last) AS under_way
FROM days d JOIN trips t ON d.destination = t.destination GROUP BY d.destination, d.day
"""

OPEN_CANCELLATIONS_PER_DAY_SQL = f"""
SELECT strftime(day, '%Y-%m-%d') AS date, count(*) FILTER (WHERE cancellation_type = 'free') AS free,
       count(*) FILTER (WHERE cancellation_type = 'cheap') AS cheap, count(*) AS total
FROM (SELECT *, unnest(range(date_trunc('day', booking_date), cancellation_end_date + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM ({history.FLAT_BOOKINGS_CURRENT_SQL}) WHERE cancellation_type <> 'not-cancellable')
WHERE booking_date <= day AND departure_date > day GROUP BY day
"""
