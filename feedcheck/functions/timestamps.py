"""Format-less timestamp parsing with an explicit grammar, and UTC calendar helpers.

Accepted text: optional surrounding white space; a four-digit year, optionally ``-month`` and
``-day`` of one or two digits; optionally a space or ``T`` and ``hour:minute`` with optional
``:second`` and fraction; optionally ``Z`` or a ``+hh:mm`` / ``-hh:mm`` offset. Missing parts take
their lowest value, times without an offset are UTC. Impossible dates and times give NULL.

Spark's own format-less cast accepts more (a bare time gets today's date, ``2021-06-09 17`` is
read as an hour), so the grammar is checked first and the instant is then assembled with
``try_make_timestamp`` in an explicit zone. Nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_TEXT = (
    r"^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{0,6})[0-9]*)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\s*$"
)

# Marks text that matched the grammar after the rewrite below; it cannot start valid input.
_MATCHED = "\u0001"
_PARTS = _MATCHED + "$1|$2|$3|$4|$5|$6|$7|$8"

MICROS_PER_DAY = 86_400_000_000


# The shape well-behaved deliveries use, ``yyyy-MM-dd HH:mm:ss.SSS``. Spark's cast reads it several times faster than a
# formatter or the grammar's expression, which is left to all other text and to what the cast refuses.
CANONICAL_LENGTH = 23


def canonical_timestamp(c: Column) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss.SSS`` text read as UTC; NULL for most other text.

    With its length, a hyphen after four characters and a digit at the end, text that the cast accepts fits the grammar as
    well, and means the same. The ``Z`` makes it UTC whatever the session zone.
    """
    shaped = (F.length(c) == CANONICAL_LENGTH) & (F.substr(c, F.lit(5), F.lit(1)) == "-") & F.substr(c, F.lit(-1)).between("0", "9")
    return F.when(shaped, F.concat(c, F.lit("Z")).try_cast("timestamp"))


def timestamp_parts(c: Column) -> Column:
    """Split text into the grammar's parts (year .. zone); the first part carries a marker
    only when the text fits the grammar."""
    return F.split(F.regexp_replace(c, TIMESTAMP_TEXT, _PARTS), r"\|")


def timestamp_from_parts(parts: Column) -> Column:
    """Assemble the instant from ``timestamp_parts``; text that did not fit, and impossible
    dates and times, give NULL."""

    def part(i: int, default: str) -> Column:
        return F.coalesce(F.nullif(F.get(parts, i), F.lit("")), F.lit(default))

    seconds = F.concat(
        part(5, "0"), F.lit("."), F.rpad(F.coalesce(F.get(parts, 6), F.lit("")), 6, "0")
    ).try_cast("decimal(8,6)")
    zone_text = F.coalesce(F.get(parts, 7), F.lit(""))
    zone = F.when((zone_text == "") | (zone_text == "Z"), F.lit("UTC")).otherwise(zone_text)
    instant = F.try_make_timestamp(
        F.substr(F.get(parts, 0), F.lit(2)).try_cast("int"),
        part(1, "1").try_cast("int"),
        part(2, "1").try_cast("int"),
        part(3, "0").try_cast("int"),
        part(4, "0").try_cast("int"),
        seconds,
        zone,
    )
    return F.when(F.get(parts, 0).startswith(_MATCHED) & (seconds < 60), instant)


def parse_timestamp_text(c: Column) -> Column:
    """Parse text by the grammar above into a TIMESTAMP, NULL when it does not parse.

    The grammar's long expression stands in a lambda function, which runs only for text that the canonical parse left
    NULL. So it stays out of the code that Spark generates for each row, which the JVM compiles only while it is short.
    """
    instants = F.transform(F.array(timestamp_parts(c)), timestamp_from_parts)
    return F.coalesce(canonical_timestamp(c), F.get(instants, F.lit(0)))


def add_parsed_timestamp(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out``, the parsed instant of text column ``source``."""
    return df.withColumn(out, parse_timestamp_text(F.col(source)))


def utc_date(ts: Column) -> Column:
    """Calendar DATE of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).try_cast("int"))


def utc_day_text(ts: Column) -> Column:
    """UTC calendar day as ``yyyy-MM-dd``."""
    return utc_date(ts).cast("string")


def utc_month_text(ts: Column) -> Column:
    """UTC calendar month as ``yyyy-MM``."""
    return F.substr(utc_date(ts).cast("string"), F.lit(1), F.lit(7))


def utc_timestamp_of_day(day_text: Column) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` text as a TIMESTAMP."""
    return F.try_make_timestamp(
        F.substr(day_text, F.lit(1), F.lit(4)).try_cast("int"),
        F.substr(day_text, F.lit(6), F.lit(2)).try_cast("int"),
        F.substr(day_text, F.lit(9), F.lit(2)).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
    )


def days_between(later_day: Column, earlier_day: Column) -> Column:
    """Whole calendar days from ``earlier_day`` to ``later_day`` (DATE columns)."""
    return F.datediff(later_day, earlier_day)
