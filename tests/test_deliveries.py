"""Deliveries that arrive in many files, and save modes that apply to single dates."""

import pytest

from feedcheck.plans import cleansing
from feedcheck.sources import feeds, storage
from feedcheck.sources.schemas import CLEAN_BOOKINGS
from feedcheck.streaming import deliveries

# Bookings below are made up for the tests.

FEED = "booking_id string, booking_date string, arrival_date string, departure_date string, source string, destination string, extraction_date string"


def booking(i, day="2023-05-02", source="OSL"):
    return (str(7_000_000_000_000 + i), "2023-05-01 06:07:08.000", "2023-07-15 00:00:00.000", "2023-07-04 00:00:00.000", source, "RIX", day)


def test_a_delivery_in_many_files_keeps_every_row(spark, out_dir):
    rows = spark.createDataFrame([booking(i) for i in range(400)], FEED)
    terms = spark.createDataFrame([], "bookingid string, cancellation_type string, enddate string, extraction_date string")
    rows.repartition(40).write.partitionBy("extraction_date").parquet(f"{out_dir}/bookings")
    terms.write.parquet(f"{out_dir}/terms")
    for _ in range(2):  # the second run finds nothing new
        deliveries.ingest_deliveries(spark, f"{out_dir}/bookings", f"{out_dir}/terms", f"{out_dir}/clean")
        stored = storage.read_dated(spark, f"{out_dir}/clean/bookings/data", CLEAN_BOOKINGS)
        assert stored.count() == stored.select("booking_id").distinct().count() == 400
    deliveries.dedup_stream(spark, f"{out_dir}/bookings", f"{out_dir}/unique")
    assert deliveries.dedup_result(spark, f"{out_dir}/unique").count() == 400


def test_terms_in_more_files_than_bookings_still_find_theirs(spark, out_dir):
    days = [f"2023-05-{d:02}" for d in range(2, 12)]
    spark.createDataFrame([booking(i, day) for i, day in enumerate(days)], FEED).write.partitionBy("extraction_date").parquet(f"{out_dir}/bookings")
    names = "bookingid string, cancellation_type string, enddate string, extraction_date string"
    term = lambda i, day: (str(7_000_000_000_000 + i), "52", "2023-07-01", day)
    terms = [term(i, day) for i, day in enumerate(days)] * 3 + [term(0, "2023-05-07"), term(1, "2023-05-09"), term(9, "2023-05-10")]  # 5 days later, 6 later, before
    spark.createDataFrame(terms, names).repartition(8).write.partitionBy("extraction_date").parquet(f"{out_dir}/terms")

    def joined():
        deliveries.flat_stream(spark, f"{out_dir}/bookings", f"{out_dir}/terms", f"{out_dir}/out", files_per_trigger=3)
        rows = deliveries.flat_stream_result(spark, f"{out_dir}/out").groupBy("booking_id", "cancellation_type").count().collect()
        return {r.booking_id - 7_000_000_000_000: (r.cancellation_type, r["count"]) for r in rows}

    want = {i: ("free", 3 + (i == 0)) for i in range(10)}
    assert joined() == want == joined()
    spark.createDataFrame([term(9, "2023-05-13"), term(2, "2023-05-13")], names).write.mode("append").partitionBy("extraction_date").parquet(f"{out_dir}/terms")
    spark.createDataFrame([booking(20, "2023-05-12")], FEED).write.mode("append").partitionBy("extraction_date").parquet(f"{out_dir}/bookings")
    assert joined() == want | {9: ("free", 4), 20: ("not-cancellable", 1)}


def test_only_new_deliveries_are_joined(spark, out_dir, monkeypatch):
    def land(*rows):
        spark.createDataFrame([*rows], FEED).write.mode("append").partitionBy("extraction_date").parquet(f"{out_dir}/bookings")

    spark.createDataFrame([], "bookingid string, cancellation_type string, enddate string, extraction_date string").write.parquet(f"{out_dir}/terms")
    read, reads = storage.read_dated, []
    monkeypatch.setattr(storage, "read_dated", lambda spark, root, schema: reads.append(root) or read(spark, root, schema))

    def run():
        reads.clear()
        deliveries.flat_stream(spark, f"{out_dir}/bookings", f"{out_dir}/terms", f"{out_dir}/out")
        return len(reads), sorted(r.booking_id - 7_000_000_000_000 for r in deliveries.flat_stream_result(spark, f"{out_dir}/out").collect())

    land(booking(1), booking(1), booking(2, "2023-05-03"))
    assert run() == (2, [1, 1, 2])
    assert run() == (0, [1, 1, 2])  # nothing has come, so no stored rows are read
    land(booking(3))  # one more file of a delivery that was joined before
    assert run() == (2, [1, 1, 2, 3])


def write(spark, rows, root, mode):
    checked = cleansing.check_bookings(feeds.as_delivered_bookings(spark.createDataFrame(rows, FEED)))
    cleansing.write_checked(checked, CLEAN_BOOKINGS.fieldNames(), root, mode)


def stored(spark, root, part):
    return sorted(r[0] for r in spark.read.parquet(f"{root}/{part}").selectExpr("cast(extraction_date as string)").collect())


def test_save_modes_apply_to_each_date(spark, out_dir):
    one, two = "2023-05-02", "2023-05-03"
    write(spark, [booking(1), booking(2, source="?")], out_dir, "overwrite")
    assert stored(spark, out_dir, "data") == stored(spark, out_dir, "errors") == [one]
    write(spark, [booking(1), booking(2)], out_dir, "overwrite")  # corrected: its old error goes
    assert stored(spark, out_dir, "data") == [one, one] and storage.read_dated(spark, f"{out_dir}/errors", spark.read.parquet(f"{out_dir}/errors").schema).count() == 0
    write(spark, [booking(3), booking(4, two)], out_dir, "ignore")
    assert stored(spark, out_dir, "data") == [one, one, two]
    with pytest.raises(FileExistsError):
        write(spark, [booking(5, two)], out_dir, "error")


def test_weekly_windows_drop_rows_older_than_the_limit_left_by_earlier_deliveries(spark, out_dir):
    def made(day, booked):
        return ("7000000000001", f"{booked} 06:00:00.000", "2024-09-15 00:00:00.000", "2024-09-04 00:00:00.000", "OSL", "RIX", day)

    rows = [made("2024-05-01", "2024-05-01"), made("2024-05-01", "2024-01-03"),  # nothing came before: both stay
            made("2024-05-02", "2024-04-01"), made("2024-05-02", "2024-03-31"), made("2024-05-02", "2024-03-30")]
    spark.createDataFrame(rows, FEED).coalesce(1).write.partitionBy("extraction_date").parquet(f"{out_dir}/in")
    deliveries.destination_windows_stream(spark, f"{out_dir}/in", f"{out_dir}/out")
    kept = {str(r.week_start)[:10]: r.bookings for r in deliveries.latest_window_counts(spark, f"{out_dir}/out").collect()}
    assert kept == {"2024-04-29": 1, "2024-01-01": 1, "2024-04-01": 1}
    assert [(str(r.week_start)[:10], r.late_rows) for r in deliveries.late_row_counts(spark, f"{out_dir}/out").collect()] == [("2024-03-25", 2)]


def test_a_scan_that_keeps_most_slots_busy_is_not_shuffled(spark):
    slots = spark.sparkContext.defaultParallelism
    for parts, after in ((slots - 1, slots - 1), (1, slots)):
        assert feeds.spread_small_scan(spark.range(0, 100, 1, parts)).rdd.getNumPartitions() == after
