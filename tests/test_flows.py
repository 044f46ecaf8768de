import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedcheck.plans import cleansing, flows, history
from feedcheck.sources import storage
from feedcheck.sources.schemas import CLEAN_BOOKINGS, CLEAN_CANCELLATIONS, ERRORS

# Booking and terms rows below are made up for the tests.

T = dt.datetime


def clean_bookings(spark, rows):
    return spark.createDataFrame(rows, CLEAN_BOOKINGS)


def clean_terms(spark, rows):
    return spark.createDataFrame(rows, CLEAN_CANCELLATIONS)


def test_report_csv_format(spark, out_dir):
    df = spark.createDataFrame([(1, "free", T(2023, 8, 4, 11, 48, 26)), (2, "cheap", None)],
                               "booking_id long, cancellation_type string, cancellation_end_date timestamp")
    storage.csv_sink(df.coalesce(1), f"{out_dir}/r")
    text = "".join(open(os.path.join(f"{out_dir}/r", f)).read() for f in sorted(os.listdir(f"{out_dir}/r")) if f.endswith(".csv"))
    assert text.splitlines() == ["booking_id,cancellation_type,cancellation_end_date",
                                 "1,free,2023-08-04T11:48:26.000Z", "2,cheap,"]


def test_arguments_are_checked_before_writing(spark, small_tables, out_dir):
    for date, mode in (("2023-00-41", "overwrite"), ("2024-02-30", "overwrite"), ("2024-03-15", "merge"),
                       (None, "overwrite"), ("2024-3-15", "overwrite")):
        with pytest.raises(storage.JobArgumentError):
            flows.daily_batch_run(spark, small_tables, out_dir=f"{out_dir}/x", date=date, mode=mode)
    assert not os.path.exists(f"{out_dir}/x")


def test_daily_run_counts_and_other_dates_untouched(spark, small_tables, out_dir):
    first = {r.output: r.rows for r in flows.daily_batch_run(spark, small_tables, out_dir, "2024-03-15").collect()}
    flows.daily_batch_run(spark, small_tables, out_dir, "2024-03-16")
    again = {r.output: r.rows for r in flows.daily_batch_run(spark, small_tables, out_dir, "2024-03-15").collect()}
    assert first == again and first["flat_errors"] == 0
    feed = spark.read.parquet(f"{small_tables}/booking_feed.parquet").where("extraction_date = '2024-03-15'").count()
    assert first["bookings_data"] + first["bookings_errors"] == feed
    assert storage.path_exists(spark, storage.date_dir(f"{out_dir}/bookings/data", "2024-03-16"))


def test_error_table_of_a_clean_date_reads_as_empty(spark, out_dir):
    storage.write_date(spark.createDataFrame([], ERRORS), f"{out_dir}/errors", "2023-11-05", "overwrite")
    df = storage.read_dated(spark, f"{out_dir}/errors", ERRORS)
    assert df.count() == 0 and df.schema == ERRORS


def test_save_modes_are_scoped_to_the_date(spark, small_tables):
    got = {r.mode: (r.outcome, r.rows_same_date, r.rows_other_date) for r in flows.save_mode_write(spark, small_tables).collect()}
    same, other = got["overwrite"][1], got["overwrite"][2]
    assert got == {"overwrite": ("written", same, other), "append": ("written", 2 * same, other),
                   "ignore": ("skipped", same, other), "error": ("failed", same, other),
                   "errorifexists": ("failed", same, other)}


def test_rerun_replaces_only_its_date(spark, small_tables, out_dir):
    result = flows.rerun_extraction_date(spark, small_tables, out_dir)
    got = {(r.extraction_date, r.output): r.rows for r in result.collect()}
    first = cleansing.clean_bookings_frame(spark, small_tables).groupBy("extraction_date").count().collect()
    for r in first:
        assert got[(r.extraction_date, "bookings_data")] == r["count"]
    assert got[("2024-02-29", "bookings_errors")] == 0
    again = {(r.extraction_date, r.output): r.rows for r in flows.rerun_extraction_date(spark, small_tables, out_dir).collect()}
    assert again == got


def test_backfill_resumes_after_an_interruption(spark, small_tables, out_dir):
    done = flows.backfill_extraction_dates(spark, small_tables, out_dir)
    want = {(r.extraction_date, r.output): r.rows for r in done.collect()}
    # simulate a run stopped while committing one date: its marker is gone and its data half-written
    victim = "2024-02-10"
    storage.delete_own(spark, f"{out_dir}/_done/{victim}")
    storage.delete_own(spark, storage.date_dir(f"{out_dir}/bookings/errors", victim))
    again = {(r.extraction_date, r.output): r.rows for r in flows.backfill_extraction_dates(spark, small_tables, out_dir).collect()}
    assert again == want
    for date in {d for d, _ in want}:
        b = spark.read.parquet(f"{small_tables}/booking_feed.parquet").where(F.col("extraction_date") == date).count()
        assert want[(date, "bookings_data")] + want[(date, "bookings_errors")] == b


def test_backfill_looks_up_the_delivery_dates_once(spark, small_tables, out_dir, monkeypatch):
    look_up, calls = flows.delivery_dates, []
    monkeypatch.setattr(flows, "delivery_dates", lambda *args: calls.append(args) or look_up(*args))
    dates = {r.extraction_date for r in flows.backfill_extraction_dates(spark, small_tables, out_dir).collect()}
    assert len(calls) == 1 and dates == {r[0] for r in look_up(spark, small_tables).collect()}


def test_current_table_merge_is_order_free_and_idempotent(spark, small_tables, out_dir):
    clean = cleansing.clean_bookings_frame(spark, small_tables).cache()
    at_once = history.CurrentTable(spark, f"{out_dir}/a", history.BOOKING_VERSION)
    at_once.merge(clean)
    stepwise = history.CurrentTable(spark, f"{out_dir}/b", history.BOOKING_VERSION)
    stepwise.merge(clean.where("extraction_date >= '2024-04-01'"))   # later deliveries first
    stepwise.merge(clean.where("extraction_date < '2024-04-01'"))
    stepwise.merge(clean)                                            # nothing new: no change
    a = history.current_bookings_from_states(at_once.states())
    b = history.current_bookings_from_states(stepwise.states())
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) == sorted(history.current_bookings_frame(clean).collect())
    clean.unpersist()


def test_row_keys_unique_across_stored_outputs(spark, small_tables, out_dir):
    data = cleansing.clean_bookings(spark, small_tables, out_dir)
    errors = storage.read_dated(spark, f"{out_dir}/errors", ERRORS)
    keys = data.select(F.col("rowKey").cast("string").alias("k")).unionByName(errors.select(F.col("rowKey").alias("k")))
    delivered = spark.read.parquet(f"{small_tables}/booking_feed.parquet").count()
    assert keys.count() == delivered
    assert keys.distinct().count() == delivered
    assert keys.where(F.col("k").isNull()).count() == 0
