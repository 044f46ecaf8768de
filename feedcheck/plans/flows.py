"""Path-to-path flows: one delivery date end to end, a restartable backfill, reruns, save modes.

Each output lives in ``<root>/<output>/extraction_date=<date>``; a save mode applies to that
date's directory only, so writing one day never touches another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedcheck.plans import cleansing, flat, reports
from feedcheck.sources import feeds, storage
from feedcheck.sources.schemas import (BOOKINGS_PER_DAY, CANCELLABLE_BOOKINGS, CLEAN_BOOKINGS,
                                       CLEAN_CANCELLATIONS, ERRORS, FLAT_BOOKINGS, without)

DAILY_OUTPUTS = ("bookings_data", "bookings_errors", "cancellations_data", "cancellations_errors",
                 "flat_data", "flat_errors", "report_bookings_per_day", "report_cancellable")
OUTPUT_PATHS = {
    "bookings_data": ("bookings/data", CLEAN_BOOKINGS),
    "bookings_errors": ("bookings/errors", ERRORS),
    "cancellations_data": ("cancellations/data", CLEAN_CANCELLATIONS),
    "cancellations_errors": ("cancellations/errors", ERRORS),
    "flat_data": ("flat/data", FLAT_BOOKINGS),
    "flat_errors": ("flat/errors", ERRORS),
}


def _one_date(df: DataFrame, date: str) -> DataFrame:
    return df.where(F.col("extraction_date") == date)


def _count_of(spark: SparkSession, output: str, path: str, csv: bool = False, schema=None) -> DataFrame:
    if not storage.has_data_files(spark, path):
        rows = spark.range(1).select(F.lit(0).cast("long").alias("rows"))
    elif csv:
        rows = spark.read.schema(schema).option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
    else:
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(F.lit(output).alias("output"), "rows")


def run_daily_batch(spark: SparkSession, tables_dir: str, root: str, date: str, mode: str = "error") -> None:
    """Cleanse both feeds for one delivery, build its flat table and both reports.

    Arguments and inputs are checked before anything is written. Each step reads the stored
    output of the previous one, as separate jobs would.
    """
    storage.check_extraction_date(date)
    storage.check_save_mode(mode)
    for name in ("booking_feed", "cancellation_feed"):
        if not storage.path_exists(spark, feeds.table_path(tables_dir, name)):
            raise storage.JobArgumentError(f"input table missing: {name}")
    bookings = feeds.as_delivered_bookings(_one_date(feeds.booking_feed(spark, tables_dir), date))
    terms = feeds.as_delivered_cancellations(_one_date(feeds.cancellation_feed(spark, tables_dir), date))
    cleansing.write_checked(cleansing.check_bookings(feeds.spread_small_scan(bookings)),
                            CLEAN_BOOKINGS.fieldNames(), f"{root}/bookings", mode, date)
    cleansing.write_checked(cleansing.check_cancellations(feeds.spread_small_scan(terms)),
                            CLEAN_CANCELLATIONS.fieldNames(), f"{root}/cancellations", mode, date)
    flat.store_flat_for_date(spark, f"{root}/bookings/data", f"{root}/cancellations/data", f"{root}/flat", date, mode)
    flat_rows = storage.read_date(spark, f"{root}/flat/data", date, FLAT_BOOKINGS)
    storage.csv_sink(reports.bookings_per_day_frame(flat_rows), storage.date_dir(f"{root}/reports/bookings_per_day", date), mode)
    storage.csv_sink(reports.cancellable_bookings_frame(flat_rows), storage.date_dir(f"{root}/reports/cancellable", date), mode)


def daily_output_counts(spark: SparkSession, root: str, date: str) -> DataFrame:
    parts = [_count_of(spark, name, storage.date_dir(f"{root}/{path}", date)) for name, (path, _) in OUTPUT_PATHS.items()]
    parts.append(_count_of(spark, "report_bookings_per_day", storage.date_dir(f"{root}/reports/bookings_per_day", date),
                           csv=True, schema=BOOKINGS_PER_DAY))
    parts.append(_count_of(spark, "report_cancellable", storage.date_dir(f"{root}/reports/cancellable", date),
                           csv=True, schema=CANCELLABLE_BOOKINGS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- backfill

BACKFILL_OUTPUTS = ("bookings_data", "bookings_errors", "cancellations_data", "cancellations_errors", "flat_data")


def delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (feeds.booking_feed(spark, tables_dir).select("extraction_date")
            .unionByName(feeds.cancellation_feed(spark, tables_dir).select("extraction_date")).distinct())


def backfill(spark: SparkSession, tables_dir: str, root: str, chunk_days: int | None = None) -> list[str]:
    """Cleanse and join every delivery date in ascending order, restartably; returns all these dates.

    Dates are computed a chunk at a time into a fresh staging folder (one job per output for the
    whole chunk), then committed date by date: the date's previous outputs are replaced by the
    staged ones and a completion marker is written last. A restart skips marked dates and redoes
    any other date whole, so no date is lost, repeated or left half-written. Outputs a date had
    before (a half-committed earlier attempt) are moved aside under ``_superseded``, not deleted.
    """
    dates = sorted(r[0] for r in delivery_dates(spark, tables_dir).collect())
    todo = [d for d in dates if not storage.path_exists(spark, f"{root}/_done/{d}")]
    size = chunk_days or max(len(todo), 1)
    for start in range(0, len(todo), size):
        chunk = todo[start:start + size]
        staging = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
        bookings = feeds.booking_feed(spark, tables_dir).where(F.col("extraction_date").isin(chunk))
        terms = feeds.cancellation_feed(spark, tables_dir).where(F.col("extraction_date").isin(chunk))
        cleansing.write_checked(cleansing.check_bookings(feeds.as_delivered_bookings(feeds.spread_small_scan(bookings))),
                                CLEAN_BOOKINGS.fieldNames(), f"{staging}/bookings")
        cleansing.write_checked(cleansing.check_cancellations(feeds.as_delivered_cancellations(feeds.spread_small_scan(terms))),
                                CLEAN_CANCELLATIONS.fieldNames(), f"{staging}/cancellations")
        flat_rows = flat.flat_bookings_frame(storage.read_dated(spark, f"{staging}/bookings/data", CLEAN_BOOKINGS),
                                             storage.read_dated(spark, f"{staging}/cancellations/data", CLEAN_CANCELLATIONS))
        storage.write_by_date(flat_rows, f"{staging}/flat/data")
        for date in chunk:
            for name in BACKFILL_OUTPUTS:
                path = OUTPUT_PATHS[name][0]
                final, staged = storage.date_dir(f"{root}/{path}", date), storage.date_dir(f"{staging}/{path}", date)
                if storage.path_exists(spark, final):
                    storage.rename(spark, final, f"{root}/_superseded/{uuid.uuid4().hex[:12]}/{path}/extraction_date={date}")
                if storage.path_exists(spark, staged):
                    storage.rename(spark, staged, final)
            storage.touch(spark, f"{root}/_done/{date}")
        storage.delete_own(spark, staging)
    return dates


def stored_counts(spark: SparkSession, root: str, dates: DataFrame, outputs: tuple[str, ...]) -> DataFrame:
    """Rows stored per date and output; pairs with nothing stored appear with 0."""
    parts = []
    for name in outputs:
        path, schema = OUTPUT_PATHS[name]
        counts = (storage.read_dated(spark, f"{root}/{path}", schema)
                  .groupBy("extraction_date").agg(F.count(F.lit(1)).alias("n")))
        parts.append(dates.join(counts, "extraction_date", "left").select(
            "extraction_date", F.lit(name).alias("output"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

DAILY_DATE = "2024-03-15"
RERUN_DATE = "2024-02-29"
SAVE_MODE_DATES = ("2024-01-01", "2024-01-02")


def daily_batch_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    date: str = DAILY_DATE, mode: str = "overwrite") -> DataFrame:
    """One delivery date end to end; returns the rows each output holds afterwards."""
    storage.check_extraction_date(date)
    storage.check_save_mode(mode)
    root = out_dir or storage.new_run_dir(spark, "daily_batch_run")
    run_daily_batch(spark, tables_dir, root, date, mode)
    return daily_output_counts(spark, root, date)


def backfill_extraction_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivery date cleansed and joined; returns rows stored per date and output."""
    root = out_dir or storage.new_run_dir(spark, "backfill")
    dates = spark.createDataFrame([(date,) for date in backfill(spark, tables_dir, root)], "extraction_date string")
    return stored_counts(spark, root, dates, BACKFILL_OUTPUTS)


def corrected_delivery(spark: SparkSession, tables_dir: str, date: str) -> DataFrame:
    """A date's delivered rows without the rows cleansing rejects (identical rows share a verdict).

    The raw values ride along through validation, so no join back is needed.
    """
    raw = _one_date(feeds.booking_feed(spark, tables_dir), date).select(*cleansing.BOOKING_FIELDS, "extraction_date")
    delivered = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in cleansing.BOOKING_FIELDS],
                           "extraction_date", *[F.col(c).alias(f"_raw_{c}") for c in cleansing.BOOKING_FIELDS])
    checked = cleansing.check_bookings(delivered)
    return checked.frame.where(F.col("_error").isNull()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in cleansing.BOOKING_FIELDS], "extraction_date")


def rerun_extraction_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          date: str = RERUN_DATE) -> DataFrame:
    """Store every date, then rerun one date in overwrite mode on its corrected delivery."""
    storage.check_extraction_date(date)
    root = out_dir or storage.new_run_dir(spark, "rerun")
    # every date stored first (dates present are replaced, so the whole job can run again)
    cleansing.store_clean_bookings(spark, tables_dir, f"{root}/bookings", "overwrite")
    corrected = feeds.as_delivered_bookings(corrected_delivery(spark, tables_dir, date))
    cleansing.write_checked(cleansing.check_bookings(feeds.spread_small_scan(corrected)),
                            CLEAN_BOOKINGS.fieldNames(), f"{root}/bookings", "overwrite", date)
    dates = feeds.booking_feed(spark, tables_dir).select("extraction_date").distinct()
    return stored_counts(spark, root, dates, ("bookings_data", "bookings_errors"))


def save_mode_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one stored date again under each save mode and report what each mode did."""
    first, second = SAVE_MODE_DATES
    base = out_dir or storage.new_run_dir(spark, "save_modes")
    rows = feeds.booking_feed(spark, tables_dir).where(F.col("extraction_date").isin(first, second))
    clean = cleansing.clean_booking_rows(cleansing.check_bookings(feeds.as_delivered_bookings(rows)))
    staged = f"{base}/clean"
    storage.write_by_date(clean, staged)
    results = []
    for mode in storage.SAVE_MODES:
        root = f"{base}/{mode}"
        for date in SAVE_MODE_DATES:
            storage.write_date(spark.read.parquet(storage.date_dir(staged, date)), root, date, "error")
        again = spark.read.parquet(storage.date_dir(staged, second))
        outcome = "written"
        try:
            storage.write_date(again, root, second, mode)
            if mode == "ignore":
                outcome = "skipped"
        except AnalysisException:
            outcome = "failed"
        counts = {d: spark.read.parquet(storage.date_dir(root, d)).count() for d in SAVE_MODE_DATES}
        results.append((mode, outcome, counts[second], counts[first]))
    return spark.createDataFrame(results, "mode string, outcome string, rows_same_date bigint, rows_other_date bigint")
