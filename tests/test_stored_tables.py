"""Save modes over data and errors together, upkeep of stored tables, and the CSV job from files to reports."""

import datetime as dt
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedcheck.plans import cleansing, history, maintenance
from feedcheck.sources import storage
from feedcheck.sources.schemas import BOOKING_FIELDS, CLEAN_BOOKINGS, CLEAN_CANCELLATIONS, ERRORS

# Booking and terms rows below are made up for the tests.

T = dt.datetime
DAY, NEXT = "2024-03-01", "2024-03-02"


def delivered(spark, *rows):
    """(booking_id, destination, date) as a delivered row; 'x' is no valid destination."""
    full = [(i, "2024-02-20 10:00:00", "2024-04-09", "2024-04-02", "BRE", to, day) for i, to, day in rows]
    return spark.createDataFrame(full, [*BOOKING_FIELDS, "extraction_date"])


def write(spark, root, mode, *rows):
    cleansing.write_checked(cleansing.check_bookings(delivered(spark, *rows)), CLEAN_BOOKINGS.fieldNames(), root, mode)


def stored(spark, root):
    data = storage.read_dated(spark, f"{root}/data", CLEAN_BOOKINGS).select("booking_id", "extraction_date")
    errors = storage.read_dated(spark, f"{root}/errors", ERRORS).select("fieldValue", "extraction_date")
    return sorted(map(tuple, data.collect())), sorted(map(tuple, errors.collect()))


def test_overwrite_replaces_clean_rows_and_errors_of_a_date(spark, out_dir):
    write(spark, out_dir, "error", ("1", "HEL", DAY), ("2", "HEL", NEXT), ("3", "x", NEXT))
    write(spark, out_dir, "overwrite", ("1", "x", DAY))
    assert stored(spark, out_dir) == ([(2, NEXT)], [("x", DAY), ("x", NEXT)])
    write(spark, out_dir, "overwrite", ("1", "HEL", DAY), ("3", "HEL", NEXT))
    assert stored(spark, out_dir) == ([(1, DAY), (3, NEXT)], [])


def test_ignored_and_refused_deliveries_leave_no_errors(spark, out_dir):
    write(spark, out_dir, "error", ("1", "HEL", DAY))
    write(spark, out_dir, "ignore", ("5", "x", DAY), ("6", "x", NEXT), ("7", "HEL", NEXT))
    assert stored(spark, out_dir) == ([(1, DAY), (7, NEXT)], [("x", NEXT)])
    with pytest.raises(FileExistsError):
        write(spark, out_dir, "error", ("5", "x", DAY))
    assert stored(spark, out_dir) == ([(1, DAY), (7, NEXT)], [("x", NEXT)])
    write(spark, out_dir, "append", ("8", "HEL", DAY), ("9", "x", DAY))
    assert stored(spark, out_dir) == ([(1, DAY), (7, NEXT), (8, DAY)], [("x", DAY), ("x", NEXT)])


def test_second_validation_hands_on_earlier_errors(spark, out_dir):
    checked = cleansing.check_bookings(delivered(spark, ("1", "HEL", DAY), ("2", "OSL", DAY), ("3", "x", NEXT)), key=None)
    airports = spark.createDataFrame([("HEL",), ("BRE",), (None,), ("HEL",)], "code string")
    again = cleansing.check_known_airports(cleansing.clean_booking_rows(checked), checked.errors, airports)
    cleansing.write_checked(again, CLEAN_BOOKINGS.fieldNames(), out_dir)
    assert stored(spark, out_dir) == ([(1, DAY)], [("OSL", DAY), ("x", NEXT)])
    new = storage.read_dated(spark, f"{out_dir}/errors", ERRORS).where("stage = 'KnownAirportStage'").first()
    assert (new.fieldName, new.error) == ("destination", "Unknown Airport Code: OSL")


def test_dates_of_a_delivery_are_read_from_one_copy_of_the_validated_rows(spark, capsys):
    checked = cleansing.check_bookings(delivered(spark, ("1", "HEL", DAY), ("3", "x", NEXT))).persist()
    dates = cleansing.delivered_dates(checked)
    dates.explain()
    assert capsys.readouterr().out.count("InMemoryRelation") == 1
    assert sorted(r[0] for r in dates.collect()) == [DAY, NEXT]
    checked.unpersist()


def _tables(spark, root):
    row = lambda i, back, day: (i, T(2024, 1, 5), back, T(2024, 1, 9), "BRE", "HEL", i, day)
    bookings = [row(1, T(2024, 2, 1), DAY), row(1, T(2024, 1, 20), NEXT), row(2, T(2024, 1, 20), DAY), row(2, T(2024, 2, 2), NEXT), row(3, T(2024, 1, 30), NEXT)]
    terms = [(1, 52, T(2024, 1, 8), 0, DAY), (2, 52, T(2024, 1, 8), 1, DAY), (9, 52, T(2024, 1, 8), 2, NEXT)]
    flat = [(*b[:6], None, "free", b[7]) for b in bookings]
    for (path, schema), rows in zip(maintenance.BOOKING_TABLES.values(), (bookings, terms, flat)):
        spark.createDataFrame(rows, schema).write.partitionBy("extraction_date").parquet(f"{root}/{path}")


def test_purge_deletes_all_versions_and_resumes(spark, out_dir, monkeypatch):
    _tables(spark, out_dir)
    cutoff, write_dates, calls = "2024-02-01 00:00:00", storage.write_dates, []

    def stops(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        write_dates(*args, **kwargs)

    monkeypatch.setattr(storage, "write_dates", stops)
    with pytest.raises(KeyboardInterrupt):
        maintenance.purge_finished_trips(spark, out_dir, cutoff)
    want = {("bookings_data", DAY): (2, 1), ("bookings_data", NEXT): (3, 1), ("cancellations_data", DAY): (2, 1), ("cancellations_data", NEXT): (1, 1), ("flat_data", DAY): (2, 1), ("flat_data", NEXT): (3, 1)}
    found = lambda: {(r.output, r.extraction_date): (r.rows_before, r.rows_after) for r in maintenance.purge_finished_trips(spark, out_dir, cutoff).collect()}
    assert found() == want
    left = storage.read_dated(spark, f"{out_dir}/bookings/data", CLEAN_BOOKINGS)
    assert sorted((r.booking_id, r.extraction_date) for r in left.collect()) == [(2, DAY), (2, NEXT)]
    assert found() == {key: (after, after) for key, (_, after) in want.items()}


def test_purge_reads_no_table_more_often_than_needed(spark, out_dir, monkeypatch):
    _tables(spark, out_dir)
    more = {"bookings/data": ((None, T(2024, 1, 5), T(2024, 1, 20), T(2024, 1, 9), "BRE", "HEL", 9, DAY), CLEAN_BOOKINGS),
            "cancellations/data": ((None, 52, T(2024, 1, 8), 3, DAY), CLEAN_CANCELLATIONS)}
    for path, (row, schema) in more.items():  # rows without an id never expire
        spark.createDataFrame([row], schema).write.mode("append").partitionBy("extraction_date").parquet(f"{out_dir}/{path}")
    read, seen = storage.read_dated, {}

    def counted(spark, root, schema):
        rows = seen.setdefault("staged" if root.endswith("/bookings_data/rows") else root, spark.sparkContext.accumulator(0))
        return spark.createDataFrame(read(spark, root, schema).rdd.map(lambda row: rows.add(1) or row), schema)

    monkeypatch.setattr(storage, "read_dated", counted)
    found = {(r.output, r.extraction_date): (r.rows_before, r.rows_after) for r in maintenance.purge_finished_trips(spark, out_dir, "2024-02-01 00:00:00").collect()}
    assert found == {("bookings_data", DAY): (3, 2), ("bookings_data", NEXT): (3, 1), ("cancellations_data", DAY): (3, 2), ("cancellations_data", NEXT): (1, 1), ("flat_data", DAY): (2, 1), ("flat_data", NEXT): (3, 1)}
    # 6 bookings are read to find expired ones, to count these per date, and to stage the other 3, which are counted at the end
    assert (seen[f"{out_dir}/bookings/data"].value, seen["staged"].value) == (3 * 6 + 3, 3)


def test_compaction_keeps_rows(spark, out_dir):
    rows = spark.range(400).selectExpr("id as booking_id", "timestamp'2024-01-01' as booking_date", "null as arrival_date", "null as departure_date", "'BRE' as source", "'HEL' as destination", "id % 50 as rowKey", f"if(id < 200, '{DAY}', '{NEXT}') as extraction_date")
    spark.createDataFrame(rows.repartition(5).rdd, CLEAN_BOOKINGS).write.partitionBy("extraction_date").parquet(f"{out_dir}/t")
    read = lambda: Counter(map(tuple, storage.read_dated(spark, f"{out_dir}/t", CLEAN_BOOKINGS).collect()))
    before = read()
    for _ in range(2):
        assert sorted(maintenance.compact_dates(spark, f"{out_dir}/t", CLEAN_BOOKINGS).collect()) == [(DAY, 200, 1), (NEXT, 200, 1)]
        assert read() == before


def test_compaction_writes_each_file_in_a_task_of_its_own(spark):
    dates = {f"2024-03-{day:02}": 1 + day % 3 for day in range(1, 31)}
    rows = spark.range(3000).selectExpr("id", "format_string('2024-03-%02d', 1 + id % 30) as extraction_date")
    tasks = maintenance._one_task_per_file(rows, dates).groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("extraction_date").alias("dates")).collect()
    assert len(tasks) == sum(dates.values()) and Counter(date for r in tasks for date in r.dates) == Counter(dates) and {len(r.dates) for r in tasks} == {1}


def test_duplicate_audit_shuffles_each_row_once_only(spark, small_tables, capsys):
    history.duplicate_booking_audit(spark, small_tables).explain()
    assert "Expand" not in capsys.readouterr().out  # which would shuffle a copy of every row for each distinct count


def test_arranged_rows_are_stored_without_a_shuffle(spark, out_dir):
    rows = spark.range(0, 8, 1, 2).select("id", F.lit("2024-01-01").alias("extraction_date"))
    for arranged, files in ((True, 2), (False, 1)):
        storage.write_by_date(rows, f"{out_dir}/{arranged}", arranged=arranged)
        assert len(storage.data_files(spark, storage.date_dir(f"{out_dir}/{arranged}", "2024-01-01"))) == files
        assert spark.read.parquet(f"{out_dir}/{arranged}").count() == 8
