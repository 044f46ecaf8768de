"""Notices of changed trips, from deliveries that stream in."""

from feedcheck.plans import cleansing
from feedcheck.streaming import changes

# Bookings below are made up for the tests.

FEED = "booking_id string, booking_date string, arrival_date string, departure_date string, source string, destination string, extraction_date string"


def booking(i, day, back="2023-07-15", to="RIX", booked="2023-05-01"):
    return (str(7_000_000_000_000 + i), f"{booked} 06:07:08.000", f"{back} 00:00:00.000", "2023-07-04 00:00:00.000", "OSL", to, day)


def deliver(spark, folder, rows, files=1):
    spark.createDataFrame(rows, FEED).repartition(files).write.mode("append").partitionBy("extraction_date").parquet(f"{folder}/in")


def notices(spark, folder, **options):
    changes.trip_changes_stream(spark, f"{folder}/in", f"{folder}/out", **options)
    return {(r.booking_id - 7_000_000_000_000, r.extraction_date): (r.changed_fields, str(r.old_arrival_date)[:10], str(r.new_arrival_date)[:10], r.old_destination, r.new_destination)
            for r in changes.trip_changes(spark, f"{folder}/out").collect()}


def test_each_change_is_told_once_across_restarts(spark, out_dir):
    one, two, three, four = (f"2023-05-0{d}" for d in range(2, 6))
    deliver(spark, out_dir, [booking(i, one) for i in range(6)] + [booking(0, one)])
    assert notices(spark, out_dir) == {}
    deliver(spark, out_dir, [booking(0, two, back="2023-07-20"), booking(1, two), booking(2, two, booked="2023-05-02"), booking(9, two),
                             booking(3, two, back="2023-07-16"), booking(3, two, to="TLL", back="2023-07-17")], files=4)
    first = {(0, two): ("arrival_date", "2023-07-15", "2023-07-20", "RIX", "RIX"), (3, two): ("arrival_date,destination", "2023-07-15", "2023-07-17", "RIX", "TLL")}
    assert notices(spark, out_dir) == first == notices(spark, out_dir)
    deliver(spark, out_dir, [booking(0, three), booking(5, four, to="TLL"), booking(3, four, to="TLL", back="2023-07-17")])
    want = first | {(0, three): ("arrival_date", "2023-07-20", "2023-07-15", "RIX", "RIX"), (5, four): ("destination", "2023-07-15", "2023-07-15", "RIX", "TLL")}
    assert notices(spark, out_dir) == want
    assert spark.read.parquet(f"{out_dir}/out/notices").count() == len(want)


def test_the_rest_of_a_delivery_corrects_its_notices(spark, out_dir):
    one, two = "2023-05-02", "2023-05-03"
    deliver(spark, out_dir, [booking(0, one), booking(1, one)])
    deliver(spark, out_dir, [booking(0, two, to="AAR"), booking(1, two, to="TLL")])
    assert set(notices(spark, out_dir)) == {(0, two), (1, two)}
    deliver(spark, out_dir, [booking(0, two), booking(1, two)])  # RIX is greater than AAR, but not than TLL
    assert set(notices(spark, out_dir)) == {(1, two)}


def test_many_small_batches_agree_with_the_whole_table(spark, small_tables, out_dir):
    feed = spark.read.parquet(f"{small_tables}/booking_feed.parquet")
    days = sorted(r[0] for r in feed.select("extraction_date").distinct().collect())
    for k in range(0, len(days), 61):  # a run for every two months
        feed.where(feed.extraction_date.isin(days[k:k + 61])).repartition(1).write.mode("append").partitionBy("extraction_date").parquet(f"{out_dir}/in")
        changes.trip_changes_stream(spark, f"{out_dir}/in", f"{out_dir}/out", files_per_trigger=1_000)
    latest = {}
    want = {}
    rows = cleansing.clean_bookings(spark, small_tables).select("extraction_date", "booking_id", "booking_date", "departure_date", "arrival_date", "source", "destination").distinct().collect()
    versions = {}
    for day, booking_id, *version in rows:
        versions[day, booking_id] = max(version, versions.get((day, booking_id), version))
    for (day, booking_id), version in sorted(versions.items()):
        old = latest.get(booking_id, version)
        if old[1:] != version[1:]:
            want[booking_id, day] = (old[1:], version[1:])
        latest[booking_id] = version
    got = {(r.booking_id, r.extraction_date): tuple([r[f"{age}_{c}"] for c in ("departure_date", "arrival_date", "source", "destination")] for age in ("old", "new"))
           for r in changes.trip_changes(spark, f"{out_dir}/out").collect()}
    assert want and got == want


def test_versions_are_compared_without_python_for_each_booking(spark, capsys):
    rows = spark.createDataFrame([booking(0, "2023-05-02")], FEED)
    changes.new_versions(cleansing.check_bookings(rows).data, None).explain()
    assert "Python" not in capsys.readouterr().out
