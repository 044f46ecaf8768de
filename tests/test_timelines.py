"""Histories, running counts and error details over small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from feedcheck.plans import cleansing, history, timelines
from feedcheck.sources import feeds
from feedcheck.sources.schemas import BOOKING_FIELDS, CLEAN_BOOKINGS, CLEAN_CANCELLATIONS

T = dt.datetime
D = [f"2024-03-0{i}" for i in range(10)]


def test_history_of_bookings_with_their_terms(spark):
    version = lambda i, to, day: (i, T(2024, 2, 1), T(2024, 5, 9), T(2024, 5, 2), "BRE", to, 0, day)
    clean = spark.createDataFrame([version(1, "HEL", D[2]), version(1, "HEL", D[3]), version(1, "OSL", D[5]), version(1, "HEL", D[7]), version(2, "HEL", D[1])], CLEAN_BOOKINGS)
    terms = spark.createDataFrame([
        (1, 52, T(2024, 4, 1), 0, D[1]), (1, 52, T(2024, 4, 1), 1, D[4]),  # known before the booking; sent again
        (1, 53, T(2024, 4, 1), 2, D[5]), (1, 54, T(2024, 4, 2), 3, D[6]), (1, 55, T(2024, 4, 2), 4, D[8]), (7, 52, T(2024, 4, 1), 5, D[1]),
    ], CLEAN_CANCELLATIONS)
    rows = timelines.flat_booking_history_frame(clean, terms)
    found = sorted(((r.booking_id, r.destination, r.cancellation_type, r.valid_from, r.valid_to) for r in rows.collect()), key=lambda r: (r[0], r[3]))
    assert found == [(1, "HEL", "free", D[2], D[5]), (1, "OSL", "cheap", D[5], D[6]), (1, "OSL", "not-cancellable", D[6], D[7]), (1, "HEL", "not-cancellable", D[7], None), (2, "HEL", "not-cancellable", D[1], None)]


def test_open_rows_of_the_history_are_the_current_table(spark, small_tables):
    rows = timelines.flat_booking_history_frame(cleansing.clean_bookings_frame(spark, small_tables), cleansing.clean_cancellations_frame(spark, small_tables))
    current = history.flat_current_frame(spark, small_tables)
    assert sorted(map(str, rows.where("valid_to is null").select(current.columns).collect())) == sorted(map(str, current.collect()))


def test_far_deadlines_and_trips_without_nights(spark):
    flat = spark.createDataFrame([
        (T(2024, 1, 1), T(2024, 1, 2), T(9000, 1, 1), "free"), (T(2024, 1, 1, 0, 0, 1), T(2024, 1, 3, 23), T(2024, 1, 3), "cheap"),
        (T(2024, 1, 5), T(2024, 1, 1), T(2024, 2, 1), "free"), (T(2024, 1, 1), T(2025, 1, 1), T(2026, 1, 1), "not-cancellable"),
    ], "booking_date timestamp, cancellation_end_date timestamp, departure_date timestamp, cancellation_type string")
    assert sorted(map(tuple, timelines.open_cancellations_frame(flat).collect())) == [("2024-01-01", 1, 0, 1), ("2024-01-02", 1, 1, 2)]
    trips = spark.createDataFrame([("HEL", T(2024, 1, 1), T(2024, 1, 4)), ("HEL", T(2024, 1, 2), T(2024, 1, 4)), ("OSL", T(2024, 1, 1, 8), T(2024, 1, 1, 9))], "destination string, departure_date timestamp, arrival_date timestamp")
    assert sorted(map(tuple, timelines.trips_under_way_frame(trips).collect())) == [("HEL", "2024-01-01", 1, 0, 1), ("HEL", "2024-01-02", 1, 0, 2), ("HEL", "2024-01-04", 0, 2, 0)]


def test_counting_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 20)
    rows = spark.range(600).selectExpr(*[f"cast(id % 599 as string) {c}" for c in [*BOOKING_FIELDS, "extraction_date"]])
    repeated = history.exact_duplicate_rows_frame(rows)
    assert repeated.rdd.getNumPartitions() == 30 and [(r.booking_id, r.copies) for r in repeated.collect()] == [("0", 2)]
