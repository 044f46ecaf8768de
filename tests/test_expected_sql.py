"""Each query with expected-result SQL gives the same multiset of rows as DuckDB on the small tables."""

import pytest

from compare import difference, duck, spark_rows, sql_rows
from feedcheck.plans import cleansing


ODD_CASES = ("flat", "rejected_with_raw", "current", "duplicates", "parse", "cast", "scorecard", "headers", "under_way", "open_per_day")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_error_records_match_expected_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    for checked, sql in ((cleansing.cleansed_bookings(spark, tables), cleansing.BOOKING_ERROR_RECORDS_SQL),
                         (cleansing.cleansed_cancellations(spark, tables), cleansing.CANCELLATION_ERROR_RECORDS_SQL)):
        errors = checked.errors.drop("rowKey")
        got, want = spark_rows(errors), sql_rows(con, sql, errors.columns)
        assert got == want, difference(got, want)
