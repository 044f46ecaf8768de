import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from feedcheck.functions.codes import cancellation_label, is_airport_code
from feedcheck.functions.hashing import row_sha256
from feedcheck.functions.text import csv_int, text_to_integral
from feedcheck.functions.timestamps import add_parsed_timestamp, parse_timestamp_text, utc_day_text

# Values below are made up for the tests, many deliberately malformed.

TIMESTAMPS = [
    ("2023-08-04 11:48:26.000", dt.datetime(2023, 8, 4, 11, 48, 26)),
    ("2023-08-04", dt.datetime(2023, 8, 4)),
    ("2023-8-4", dt.datetime(2023, 8, 4)),
    ("2023-08", dt.datetime(2023, 8, 1)),
    ("2021", dt.datetime(2021, 1, 1)),
    ("2023-08-04T11:48:26+02:00", dt.datetime(2023, 8, 4, 9, 48, 26)),
    ("2024-05-01T01:11:54.021+01:00", dt.datetime(2024, 5, 1, 0, 11, 54, 21000)),
    (" 2023-08-04 ", dt.datetime(2023, 8, 4)),
    ("2023-08-04 11:48Z", dt.datetime(2023, 8, 4, 11, 48)),
    ("2023-08-04 1:2:3", dt.datetime(2023, 8, 4, 1, 2, 3)),
    ("2023-08-04 11:48:26.123456789", dt.datetime(2023, 8, 4, 11, 48, 26, 123456)),
    ("2024-02-29 23:59:59.999", dt.datetime(2024, 2, 29, 23, 59, 59, 999000)),
    # text that does not parse
    ("11:48:26", None), ("2023-08-04 17", None), ("2023-08-04 24:00:00", None), ("2021-02-30", None),
    ("2024-06-31", None), ("2024-13-01", None), ("0000-00-00 00:00:00", None), ("31.06.2024", None),
    ("24/06/2024", None), ("soon", None), ("TBD", None), ("-2147483648", None), ("", None), (None, None),
    ("12023-08-04", None), ("2023-08-04 11:48:60", None), ("2023-08-04 11:48:26 UTC", None),
    ("2024-02-30 00:00:00.000", None), ("-2023-08-04 11:48:26.12", None), ("+2023-08-04 11:48:26.12", None),
    ("12023-08-04 11:48:26.12", None), ("2023-08-04 11:48:26.12N", None),
]


def test_timestamp_grammar_both_forms_agree(spark):
    df = spark.createDataFrame(TIMESTAMPS, "v string, want timestamp")
    staged = add_parsed_timestamp(df, "v", "staged").withColumn("single", parse_timestamp_text(F.col("v")))
    for row in staged.collect():
        assert row.staged == row.want, row.v
        assert row.single == row.want, row.v


def test_timestamp_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 01:30:00.000",), ("2024-03-10",)], "v string")
        days = [r.d for r in df.select(utc_day_text(parse_timestamp_text(F.col("v"))).alias("d")).collect()]
        micros = [r.m for r in df.select(F.unix_micros(parse_timestamp_text(F.col("v"))).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == ["2024-03-10", "2024-03-10"]
    assert micros == [int(dt.datetime(2024, 3, 10, 1, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6),
                      int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp() * 1e6)]


@pytest.mark.parametrize("text, want", [
    ("13", 13), (" 13 ", 13), ("+5", 5), ("13.7", 13), ("-13.7", -13), ("13.", 13), ("1000004708321.0", 1000004708321),
    ("\t13\n", 13), (".5", None), ("1e3", None), ("0x1A", None), ("1_000", None), ("", None), ("br", None),
    ("12,345", None), ("BK-1000000289907", None), ("9223372036854775808", None), (None, None),
    ("9223372036854775807", 9223372036854775807),
])
def test_text_to_long(spark, text, want):
    got = spark.createDataFrame([(text,)], "v string").select(text_to_integral(F.col("v"), "long")).first()[0]
    assert got == want


@pytest.mark.parametrize("text, want", [
    ("52", 52), ("+53", 53), ("-1", -1), ("52.0", None), (" 53 ", None), ("free", None), ("", None), (None, None),
    ("2147483648", None),
])
def test_csv_int(spark, text, want):
    assert spark.createDataFrame([(text,)], "v string").select(csv_int(F.col("v"))).first()[0] == want


@pytest.mark.parametrize("code, ok", [
    ("BRE", True), ("ZZZ", True), ("BRE\n", True), ("BRE\r", False), ("BRE\n\n", False), (" BRE", False),
    ("bre", False), ("ÄBC", False), ("AB1", False), ("", False), ("1", False), (None, False),
])
def test_airport_code(spark, code, ok):
    assert spark.createDataFrame([(code,)], "v string").select(is_airport_code(F.col("v"))).first()[0] is ok


def test_labels(spark):
    rows = spark.createDataFrame([(52,), (53,), (56,), (None,)], "c int").select(cancellation_label(F.col("c"))).collect()
    assert [r[0] for r in rows] == ["free", "cheap", "not-cancellable", "not-cancellable"]


def test_row_hash_brute_force(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, ""), ("", None), ("é", "x"), ("ab", "c")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(row_sha256(F.col("a"), F.col("b"))).collect()]

    def canonical(values):
        out = b""
        for v in values:
            out += b"0" if v is None else b"1" + str(len(v.encode())).encode() + b":" + v.encode()
        return hashlib.sha256(out).hexdigest()

    assert got == [canonical(r) for r in rows]
    assert got[0] == got[5] and len(set(got[:5])) == 5
