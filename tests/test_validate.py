import datetime as dt
import re

from pyspark.sql import functions as F

from feedcheck.operators import rules as R
from feedcheck.operators.validate import validate
from feedcheck.plans import cleansing
from feedcheck.sources import feeds

# Booking rows below are made up for the tests, some deliberately broken.

BOOKING = "booking_id string, booking_date string, arrival_date string, departure_date string, source string, destination string, extraction_date string"
GOOD = ("1000000000001", "2023-08-04 11:48:26.000", "2023-08-20 00:00:00.000", "2023-08-13 00:00:00.000", "BRE", "HEL", "2023-11-05")


def booking_rows(spark, rows):
    return feeds.as_delivered_bookings(spark.createDataFrame(rows, BOOKING))


def errors_of(checked):
    return sorted((r.stage, r.fieldName, r.fieldValue, r.error) for r in checked.errors.collect())


def test_clean_rows_and_first_failure_only(spark):
    rows = [
        GOOD,
        ("no-number-7q",) + GOOD[1:],
        # two faults: the non-numeric id comes later in rule order than the NULL destination
        ("x1", GOOD[1], GOOD[2], GOOD[3], "BRE", None, GOOD[6]),
        (GOOD[0], GOOD[1], GOOD[2], GOOD[3], "bre", "HEL", GOOD[6]),
        (GOOD[0], "soon", GOOD[2], GOOD[3], "BRE", "HEL", GOOD[6]),
        (GOOD[0], GOOD[1], "", GOOD[3], "BRE", "HEL", GOOD[6]),
    ]
    checked = cleansing.check_bookings(booking_rows(spark, rows))
    data = checked.data.collect()
    assert len(data) == 1
    assert data[0].booking_id == 1000000000001
    assert data[0].booking_date == dt.datetime(2023, 8, 4, 11, 48, 26)
    assert errors_of(checked) == sorted([
        ("CastColumnStage", "booking_id", "no-number-7q", "Unable to cast no-number-7q to long"),
        ("ValidateNotNullColumnStage", "destination", "null", "Column cannot be null"),
        ("ValidateAirportCodeStage", "source", "bre", "Invalid Airport Code: bre"),
        ("ParseDateTimeStringStage", "booking_date", "soon", "Unable to parse DateTime string"),
        ("ValidateNotNullColumnStage", "arrival_date", "null", "Column cannot be null"),
    ])
    keys = [r.rowKey for r in checked.frame.collect()]
    assert len(set(keys)) == len(rows) and None not in keys


def test_empty_rule_list_keeps_everything(spark):
    df = booking_rows(spark, [GOOD, (None,) * 6 + ("2023-11-05",)]).withColumn("rowKey", F.monotonically_increasing_id())
    checked = validate(df, [])
    assert checked.data.count() == 2 and checked.errors.count() == 0


def test_cancellation_null_id_is_quarantined_not_a_crash(spark):
    raw = spark.createDataFrame([(None, "52", "2023-08-04 00:00:00.000", "2023-11-05"),
                                 ("", "53", "2023-08-04", "2023-11-05"),
                                 ("7", "52.0", "2023-08-04", "2023-11-05"),
                                 ("8", "br", None, "2023-11-05"),
                                 ("9", "56", "2023-08-04", "2023-11-05")],
                                "bookingid string, cancellation_type string, enddate string, extraction_date string")
    checked = cleansing.check_cancellations(feeds.as_delivered_cancellations(raw))
    assert errors_of(checked) == sorted([
        ("CastColumnStage", "booking_id", "null", "Unable to cast null to long"),
        ("CastColumnStage", "booking_id", "null", "Unable to cast null to long"),
        ("ValidateNotNullColumnStage", "cancellation_code", "null", "Column cannot be null"),
        ("ValidateNotNullColumnStage", "end_date", "null", "Column cannot be null"),
    ])
    assert [(r.booking_id, r.cancellation_code) for r in checked.data.collect()] == [(9, 56)]


def test_text_code_is_cast_when_given_as_text(spark):
    raw = spark.createDataFrame([("1", "53", "2023-08-04"), ("2", "br", "2023-08-04")],
                                "bookingid string, cancellation_type string, enddate string").withColumn("extraction_date", F.lit("2023-11-05"))
    checked = cleansing.check_cancellations(raw)
    assert errors_of(checked) == [("CastColumnStage", "cancellation_code", "br", "Unable to cast br to int")]


def test_null_reaching_airport_rule_alone_is_rejected(spark):
    df = spark.createDataFrame([("1", None)], "rowKey string, code string")
    checked = validate(df, [R.require_airport_code("code")], key="rowKey")
    assert [r.error for r in checked.errors.collect()] == ["Invalid Airport Code: null"]


def test_plan_is_one_pass_without_duplicated_work(spark, small_tables):
    checked = cleansing.cleansed_bookings(spark, small_tables)
    for frame in (checked.data, checked.errors, checked.data.groupBy("destination").count()):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        # each of the three dates is parsed by the grammar once: the output filter is not pushed
        # below the rule chain (which would inline every conversion into it)
        assert plan.count("regexp_replace") <= 3
    physical = checked.data._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert physical.count("FileScan") == 1


def test_plan_size_grows_linearly_with_rules(spark):
    df = spark.createDataFrame([("1", "a")], "rowKey string, v string")
    sizes = []
    for n in (4, 8, 16):
        rules = [R.custom_rule(f"S{i}", "v", lambda c: c == "x", "bad") for i in range(n)]
        sizes.append(len(validate(df, rules).data._jdf.queryExecution().optimizedPlan().toString()))
    assert sizes[2] < 3 * sizes[1] < 9 * sizes[0]


def test_generated_code_is_short_enough_to_be_compiled(spark, capsys):
    cleansing.check_bookings(booking_rows(spark, [GOOD])).data.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000  # bytes; the JVM interprets longer methods


def test_conversions_that_follow_one_another_share_a_projection(spark):
    rows = spark.createDataFrame([("2024-01-02", "2024-01-03", "x"), ("x", "2024-01-03", "y")], "a string, b string, c string").withColumn("rowKey", F.lit(1))
    frame = {n: validate(rows, [R.parse_timestamp(c) for c in "abc"[:n]]).frame for n in (1, 3)}
    steps = {n: df._jdf.queryExecution().optimizedPlan().toString().count("Project [") for n, df in frame.items()}
    assert steps[1] == steps[3]
    assert [(r._error.fieldName, r._error.fieldValue) for r in frame[3].collect()] == [("c", "x"), ("a", "x")]


def test_a_column_converted_twice_is_judged_after_each_conversion(spark):
    rows = spark.createDataFrame([("70000",), ("x",), ("7",)], "a string").withColumn("rowKey", F.lit(1))
    checked = validate(rows, [R.checked_cast("a", "long"), R.checked_cast("a", "short", source_is_text=False)])
    assert [r.a for r in checked.data.collect()] == [7]
    assert sorted(r.error for r in checked.errors.collect()) == ["Unable to cast 70000 to short", "Unable to cast x to long"]
