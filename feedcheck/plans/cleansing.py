"""Cleansing of the booking and cancellation-terms feeds (ordered rules with quarantine).

Bookings: six not-NULL rules, booking_id to long, source and destination airport codes, then the
three dates parsed. Terms: columns renamed, deadline and code not NULL, id to long, code to int,
deadline parsed. A row is reported for its first failed rule only. Both run as one projection
over the scan: no shuffle, one pass, every row in exactly one output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators import rules as R
from feedcheck.operators.keys import add_row_key
from feedcheck.operators.validate import Checked, validate
from feedcheck.sources import feeds, storage
from feedcheck.sources.schemas import BOOKING_FIELDS, CLEAN_BOOKINGS, CLEAN_CANCELLATIONS, ERRORS

BOOKING_DATES = ("booking_date", "arrival_date", "departure_date")
CANCELLATION_RENAMES = {"enddate": "end_date", "bookingid": "booking_id", "cancellation_type": "cancellation_code"}


def booking_rules() -> list[R.Rule]:
    """The bookings rule list, in the order that decides which error a row gets."""
    return (
        [R.require_not_null(c) for c in BOOKING_FIELDS]
        + [R.checked_cast("booking_id", "long")]
        + [R.require_airport_code("source"), R.require_airport_code("destination")]
        + [R.parse_timestamp(c) for c in BOOKING_DATES]
    )


def cancellation_rules(code_is_text: bool = False) -> list[R.Rule]:
    """The terms rule list (on the renamed columns)."""
    return [
        R.require_not_null("end_date"),
        R.require_not_null("cancellation_code"),
        R.checked_cast("booking_id", "long"),
        R.checked_cast("cancellation_code", "int", source_is_text=code_is_text),
        R.parse_timestamp("end_date"),
    ]


def check_bookings(delivered: DataFrame, extra_rules: list[R.Rule] | None = None,
                   key: str | None = None) -> Checked:
    """Validate delivered booking rows (six text columns and ``extraction_date``).

    A ``rowKey`` is generated unless ``key`` names an existing key column.
    """
    keyed = delivered if key is None else delivered.withColumnRenamed(key, "rowKey")
    return validate(keyed, booking_rules() + list(extra_rules or []), "rowKey", ("extraction_date",),
                    generate_key=key is None)


def check_cancellations(delivered: DataFrame, key: str | None = None) -> Checked:
    """Validate delivered terms rows (``bookingid, cancellation_type, enddate, extraction_date``)."""
    keyed = delivered if key is None else delivered.withColumnRenamed(key, "rowKey")
    renamed = keyed.withColumnsRenamed(CANCELLATION_RENAMES)
    code_is_text = dict(renamed.dtypes)["cancellation_code"] == "string"
    return validate(renamed, cancellation_rules(code_is_text), "rowKey", ("extraction_date",),
                    generate_key=key is None)


def clean_booking_rows(checked: Checked) -> DataFrame:
    return checked.data.select(*CLEAN_BOOKINGS.fieldNames())


def clean_cancellation_rows(checked: Checked) -> DataFrame:
    return checked.data.select(*CLEAN_CANCELLATIONS.fieldNames())


def cleansed_bookings(spark: SparkSession, tables_dir: str) -> Checked:
    """Validated booking feed, every delivery.

    Row keys are generated on the scan (fixed per file split), before any spreading shuffle, so
    they do not depend on the order in which shuffled rows arrive.
    """
    feed = feeds.spread_small_scan(add_row_key(feeds.booking_feed(spark, tables_dir)), key="rowKey")
    return check_bookings(feeds.as_delivered_bookings(feed, "rowKey"), key="rowKey")


def cleansed_cancellations(spark: SparkSession, tables_dir: str) -> Checked:
    """Validated cancellation feed, every delivery."""
    feed = feeds.spread_small_scan(add_row_key(feeds.cancellation_feed(spark, tables_dir)), key="rowKey")
    return check_cancellations(feeds.as_delivered_cancellations(feed, "rowKey"), key="rowKey")


def clean_bookings_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean booking rows of every delivery as a lazy frame (no write)."""
    return clean_booking_rows(cleansed_bookings(spark, tables_dir))


def clean_cancellations_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean terms rows of every delivery as a lazy frame (no write)."""
    return clean_cancellation_rows(cleansed_cancellations(spark, tables_dir))


def delivered_dates(checked: Checked) -> DataFrame:
    """Each date of the validated rows and of the errors handed on to them.

    New errors are rows of the validated frame, so it is named once: where a query names a persisted frame twice before
    it is stored, executors compute its partitions for each.
    """
    dates = checked.frame.select("extraction_date")
    if checked.earlier_errors is not None:
        dates = dates.unionByName(checked.earlier_errors.select("extraction_date"))
    return dates.distinct()


def write_checked(checked: Checked, data_columns: list[str], root: str, mode: str = "error",
                  date: str | None = None, batch: int | None = None) -> None:
    """Store errors, then clean rows, under ``root/errors`` and ``root/data`` by extraction date.

    The mode is settled once per date for both tables: a date is written to both or to neither, and an overwritten date
    keeps nothing of an earlier delivery in either, also where the new one has no errors or no clean rows. With
    ``batch`` the rows go into a folder of that batch, beside those of other batches of the same date.

    The validated frame is persisted so both writes share one scan and one set of row keys. With
    ``date`` the rows all belong to that date and go to its own directory, the mode scoped to it.
    """
    spark, inner = checked.frame.sparkSession, "" if batch is None else f"/batch={batch}"
    paths = [f"{root}/errors{inner}", f"{root}/data{inner}"]
    persisted = checked.persist()
    try:
        delivered = {date} if date else {r[0] for r in delivered_dates(persisted).collect()}  # at most one per day
        dates = storage.dates_to_write(spark, paths, delivered, mode)
        for rows, path in zip((persisted.errors, persisted.data.select(*data_columns)), paths):
            storage.write_dates(rows, path, dates, overwrite=mode == "overwrite")
    finally:
        persisted.unpersist()


def store_clean_bookings(spark: SparkSession, tables_dir: str, root: str, mode: str = "error") -> None:
    write_checked(cleansed_bookings(spark, tables_dir), CLEAN_BOOKINGS.fieldNames(), root, mode)


def store_clean_cancellations(spark: SparkSession, tables_dir: str, root: str, mode: str = "error") -> None:
    write_checked(cleansed_cancellations(spark, tables_dir), CLEAN_CANCELLATIONS.fieldNames(), root, mode)


def check_known_airports(clean: DataFrame, errors: DataFrame, airports: DataFrame) -> Checked:
    """Clean bookings validated again: source, then destination, must be in the airport list; earlier errors stay."""
    known = airports.select("code")
    rules = [R.require_listed(c, known, "KnownAirportStage", "Unknown Airport Code: ") for c in ("source", "destination")]
    return validate(clean, rules, "rowKey", ("extraction_date",), earlier_errors=errors)


# ---------------------------------------------------------------- jobs

def clean_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse every booking delivery; store clean rows and errors by date; return the clean rows."""
    root = out_dir or storage.new_run_dir(spark, "clean_bookings")
    store_clean_bookings(spark, tables_dir, root)
    return storage.read_dated(spark, f"{root}/data", CLEAN_BOOKINGS)


def clean_bookings_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse every booking delivery; store both outputs; return the error records."""
    root = out_dir or storage.new_run_dir(spark, "clean_bookings")
    store_clean_bookings(spark, tables_dir, root)
    return storage.read_dated(spark, f"{root}/errors", ERRORS)


def clean_cancellations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse every terms delivery; store clean rows and errors by date; return the clean rows."""
    root = out_dir or storage.new_run_dir(spark, "clean_cancellations")
    store_clean_cancellations(spark, tables_dir, root)
    return storage.read_dated(spark, f"{root}/data", CLEAN_CANCELLATIONS)


def clean_cancellations_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse every terms delivery; store both outputs; return the error records."""
    root = out_dir or storage.new_run_dir(spark, "clean_cancellations")
    store_clean_cancellations(spark, tables_dir, root)
    return storage.read_dated(spark, f"{root}/errors", ERRORS)


def airport_list_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the stored clean bookings against the airport list; store survivors and the errors of both validations.

    Returns all errors. Per date, delivered rows are surviving rows plus errors.
    """
    root = out_dir or storage.new_run_dir(spark, "airport_list_validation")
    store_clean_bookings(spark, tables_dir, f"{root}/bookings")
    clean = storage.read_dated(spark, f"{root}/bookings/data", CLEAN_BOOKINGS)
    errors = storage.read_dated(spark, f"{root}/bookings/errors", ERRORS)
    write_checked(check_known_airports(clean, errors, feeds.airports(spark, tables_dir)), CLEAN_BOOKINGS.fieldNames(), f"{root}/known")
    return storage.read_dated(spark, f"{root}/known/errors", ERRORS)


def rejected_rows_with_raw_frame(feed: DataFrame) -> Checked:
    """Validated bookings carrying each row's delivered values, for errors with their full row."""
    raw = {f"_raw_{c}": F.col(c) for c in BOOKING_FIELDS}
    delivered = feed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in BOOKING_FIELDS], "extraction_date",
                            *[F.col(c).alias(k) for k, c in ((k, k[5:]) for k in raw)])
    return check_bookings(delivered)


def rejected_rows_with_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every booking error record with the full row it came from, exactly as delivered.

    The delivered values ride through validation in the same pass, so no join back is needed; the
    keyed delivered rows and the error records are also stored, linked by ``rowKey``.
    """
    root = out_dir or storage.new_run_dir(spark, "rejected_rows_with_raw")
    checked = rejected_rows_with_raw_frame(feeds.spread_small_scan(feeds.booking_feed(spark, tables_dir))).persist()
    try:
        keyed_raw = checked.frame.select("rowKey", *[F.col(f"_raw_{c}").alias(c) for c in BOOKING_FIELDS],
                                         "extraction_date")
        storage.write_by_date(keyed_raw, f"{root}/delivered")
        storage.write_by_date(checked.errors, f"{root}/errors")
        rejected = checked.frame.where(F.col("_error").isNotNull()).select(
            "_error.stage", "_error.fieldName", "_error.fieldValue", "_error.error",
            *[F.col(f"_raw_{c}").alias(c) for c in BOOKING_FIELDS], "extraction_date")
        storage.write_by_date(rejected, f"{root}/rejected")
    finally:
        checked.unpersist()
    return (spark.read.option("basePath", f"{root}/rejected").parquet(f"{root}/rejected")
            .select("stage", "fieldName", "fieldValue", "error", *BOOKING_FIELDS, F.col("extraction_date").cast("string")))


def booking_errors_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking error records of every delivery as a lazy frame (no write)."""
    return cleansed_bookings(spark, tables_dir).errors


def cancellation_errors_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms error records of every delivery as a lazy frame (no write)."""
    return cleansed_cancellations(spark, tables_dir).errors


# ---------------------------------------------------------------- expected-result SQL (DuckDB)
#
# The same cleansing written as plain SQL over the feed tables, used by the tests as an
# independent statement of the rules. Row keys are generated, so they are left out.

_SQL_TIMESTAMP_PATTERN = (r"^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?"
                          r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{0,6})[0-9]*)?)?)?"
                          r"(Z|[+-][0-9]{2}:[0-9]{2})?\s*$")
_SQL_INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"


def sql_timestamp(col: str) -> str:
    """SQL expression parsing ``col`` by the timestamp grammar into a UTC TIMESTAMP, else NULL."""
    p = f"regexp_extract({col}, '{_SQL_TIMESTAMP_PATTERN}', ['y','mo','d','h','mi','s','f','z'])"

    def num(part: str, default: str) -> str:
        return f"CAST(coalesce(nullif({p}.{part}, ''), '{default}') AS BIGINT)"

    offset = (f"(CASE WHEN {p}.z IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({p}.z, 1, 1) = '-' THEN -1 ELSE 1 END)"
              f" * (CAST(substr({p}.z, 2, 2) AS INT) * 60 + CAST(substr({p}.z, 5, 2) AS INT)) END)")
    seconds = f"({num('s', '0')} + CAST('0.' || rpad({p}.f, 6, '0') AS DOUBLE))"
    return (f"(CASE WHEN regexp_matches({col}, '{_SQL_TIMESTAMP_PATTERN}') AND {num('h', '0')} < 24 "
            f"AND {num('mi', '0')} < 60 AND {num('s', '0')} < 60 THEN "
            f"try(make_timestamp(CAST({p}.y AS BIGINT), {num('mo', '1')}, {num('d', '1')}, {num('h', '0')}, "
            f"{num('mi', '0')}, {seconds})) - to_minutes(CAST({offset} AS BIGINT)) END)")


def sql_integer(col: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST(nullif(regexp_extract({col}, '{_SQL_INTEGER_PATTERN}', 1), '') AS {sql_type})"


def sql_plain_int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"


def _sql_code(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '[A-Z]{{3}}\\n?'), false)"




CHECKED_BOOKINGS_SQL = f"""
SELECT *,
  CASE
    {' '.join(f"WHEN {c} IS NULL THEN {{'stage': 'ValidateNotNullColumnStage', 'fieldName': '{c}', 'fieldValue': 'null', 'error': 'Column cannot be null'}}" for c in BOOKING_FIELDS)}
    WHEN id_long IS NULL THEN {{'stage': 'CastColumnStage', 'fieldName': 'booking_id', 'fieldValue': booking_id, 'error': 'Unable to cast ' || booking_id || ' to long'}}
    WHEN NOT {_sql_code('source')} THEN {{'stage': 'ValidateAirportCodeStage', 'fieldName': 'source', 'fieldValue': source, 'error': 'Invalid Airport Code: ' || source}}
    WHEN NOT {_sql_code('destination')} THEN {{'stage': 'ValidateAirportCodeStage', 'fieldName': 'destination', 'fieldValue': destination, 'error': 'Invalid Airport Code: ' || destination}}
    {' '.join(f"WHEN ts_{c} IS NULL THEN {{'stage': 'ParseDateTimeStringStage', 'fieldName': '{c}', 'fieldValue': {c}, 'error': 'Unable to parse DateTime string'}}" for c in BOOKING_DATES)}
  END AS failure
FROM (
  SELECT *, {sql_integer('booking_id')} AS id_long,
    {', '.join(f"{sql_timestamp(c)} AS ts_{c}" for c in BOOKING_DATES)}
  FROM (SELECT {', '.join(f"nullif({c}, '') AS {c}" for c in BOOKING_FIELDS)}, extraction_date,
               {', '.join(f"{c} AS raw_{c}" for c in BOOKING_FIELDS)} FROM booking_feed)
)
"""

CLEAN_BOOKING_ROWS_SQL = f"""
SELECT id_long AS booking_id, ts_booking_date AS booking_date, ts_arrival_date AS arrival_date,
       ts_departure_date AS departure_date, source, destination, extraction_date
FROM ({CHECKED_BOOKINGS_SQL}) WHERE failure IS NULL
"""

BOOKING_ERROR_RECORDS_SQL = f"""
SELECT failure.stage AS stage, failure.fieldName AS fieldName, failure.fieldValue AS fieldValue,
       failure.error AS error, extraction_date
FROM ({CHECKED_BOOKINGS_SQL}) WHERE failure IS NOT NULL
"""

CHECKED_CANCELLATIONS_SQL = f"""
SELECT *,
  CASE
    WHEN end_date IS NULL THEN {{'stage': 'ValidateNotNullColumnStage', 'fieldName': 'end_date', 'fieldValue': 'null', 'error': 'Column cannot be null'}}
    WHEN cancellation_code IS NULL THEN {{'stage': 'ValidateNotNullColumnStage', 'fieldName': 'cancellation_code', 'fieldValue': 'null', 'error': 'Column cannot be null'}}
    WHEN id_long IS NULL THEN {{'stage': 'CastColumnStage', 'fieldName': 'booking_id', 'fieldValue': coalesce(booking_id, 'null'), 'error': 'Unable to cast ' || coalesce(booking_id, 'null') || ' to long'}}
    WHEN ts_end_date IS NULL THEN {{'stage': 'ParseDateTimeStringStage', 'fieldName': 'end_date', 'fieldValue': end_date, 'error': 'Unable to parse DateTime string'}}
  END AS failure
FROM (
  SELECT *, {sql_integer('booking_id')} AS id_long, {sql_timestamp('end_date')} AS ts_end_date
  FROM (SELECT nullif(bookingid, '') AS booking_id, {sql_plain_int('cancellation_type')} AS cancellation_code,
               nullif(enddate, '') AS end_date, extraction_date FROM cancellation_feed)
)
"""

CLEAN_CANCELLATION_ROWS_SQL = f"""
SELECT id_long AS booking_id, cancellation_code, ts_end_date AS end_date, extraction_date
FROM ({CHECKED_CANCELLATIONS_SQL}) WHERE failure IS NULL
"""

CANCELLATION_ERROR_RECORDS_SQL = f"""
SELECT failure.stage AS stage, failure.fieldName AS fieldName, failure.fieldValue AS fieldValue,
       failure.error AS error, extraction_date
FROM ({CHECKED_CANCELLATIONS_SQL}) WHERE failure IS NOT NULL
"""

REJECTED_ROWS_WITH_RAW_SQL = f"""
SELECT failure.stage AS stage, failure.fieldName AS fieldName, failure.fieldValue AS fieldValue, failure.error AS error,
       {', '.join(f"raw_{c} AS {c}" for c in BOOKING_FIELDS)}, extraction_date
FROM ({CHECKED_BOOKINGS_SQL}) WHERE failure IS NOT NULL
"""
