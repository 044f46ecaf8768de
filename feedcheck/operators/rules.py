"""Validation rules: a named check on one column, optionally converting it in place.

A rule is plain data plus column expressions, so a list of rules folds into chained projections
that Catalyst merges into one pass over the input. Every expression here must be
non-throwing: later rules also see rows an earlier rule rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.codes import AIRPORT_CODE_PATTERN, is_airport_code
from feedcheck.functions.text import checked_conversion, text_or_null_word
from feedcheck.functions.timestamps import parse_timestamp_text

# Stage names and messages are output data: downstream consumers filter on them.
NOT_NULL_STAGE = "ValidateNotNullColumnStage"
CAST_STAGE = "CastColumnStage"
TIMESTAMP_STAGE = "ParseDateTimeStringStage"
AIRPORT_STAGE = "ValidateAirportCodeStage"
NOT_NULL_MESSAGE = "Column cannot be null"
TIMESTAMP_MESSAGE = "Unable to parse DateTime string"


@dataclass(frozen=True)
class Rule:
    """One ordered check.

    ``convert`` gives the column's new value (``None`` keeps it). ``convert_frame(df, field,
    out)`` is the alternative for conversions worth staging over several projections: it adds
    column ``out`` holding the new value. ``failed(value, new)`` is a boolean that
    must never be NULL; ``field_value`` and ``message`` build the error text from the value as it
    was before this rule converted it.
    """

    stage: str
    field: str
    failed: Callable[[Column, Column], Column]
    message: Callable[[Column], Column]
    field_value: Callable[[Column], Column] = text_or_null_word
    convert: Callable[[Column], Column] | None = None
    convert_frame: Callable[[DataFrame, str, str], DataFrame] | None = None


def require_not_null(field: str) -> Rule:
    """Reject NULL. Empty and blank text pass (read empty cells as NULL before if wanted)."""
    return Rule(
        stage=NOT_NULL_STAGE,
        field=field,
        failed=lambda value, _new: value.isNull(),
        message=lambda _value: F.lit(NOT_NULL_MESSAGE),
        field_value=lambda _value: F.lit("null"),
    )


def checked_cast(field: str, type_name: str, source_is_text: bool = True) -> Rule:
    """Convert in place; reject when the result is NULL, NULL input included.

    For text to an integral type, surrounding white space is ignored and a fraction truncated.
    The message names the type as the caller spelt it.
    """
    return Rule(
        stage=CAST_STAGE,
        field=field,
        convert=lambda value: checked_conversion(value, type_name, source_is_text),
        failed=lambda _value, new: new.isNull(),
        message=lambda value: F.concat(
            F.lit("Unable to cast "), text_or_null_word(value), F.lit(f" to {type_name}")
        ),
    )


def parse_timestamp(field: str) -> Rule:
    """Parse date/time text without a format into a TIMESTAMP; reject failures and NULL."""
    return Rule(
        stage=TIMESTAMP_STAGE,
        field=field,
        convert=parse_timestamp_text,
        failed=lambda _value, new: new.isNull(),
        message=lambda _value: F.lit(TIMESTAMP_MESSAGE),
    )


def require_airport_code(field: str) -> Rule:
    """Accept exactly three ASCII capitals (one trailing line feed tolerated); NULL fails."""
    return require_pattern(field, AIRPORT_CODE_PATTERN, AIRPORT_STAGE, "Invalid Airport Code: ")


def require_pattern(field: str, pattern: str, stage: str, message_prefix: str) -> Rule:
    """General pattern rule: the whole value must match a Java regular expression."""
    check = is_airport_code if pattern == AIRPORT_CODE_PATTERN else (
        lambda c: F.coalesce(c.rlike(pattern), F.lit(False)))
    return Rule(
        stage=stage,
        field=field,
        failed=lambda value, _new: ~check(value),
        message=lambda value: F.concat(F.lit(message_prefix), text_or_null_word(value)),
    )


def require_listed(field: str, known: DataFrame, stage: str, message_prefix: str) -> Rule:
    """Accept only values that stand in the one column of ``known``, compared exactly; NULL fails.

    The list is joined, not collected: Spark broadcasts it if it is small, and shuffles both sides otherwise.
    """
    def look_up(df: DataFrame, column: str, out: str) -> DataFrame:
        listed = known.toDF(out).where(F.col(out).isNotNull()).distinct()
        return df.join(listed, F.col(column) == F.col(out), "left")

    return Rule(
        stage=stage,
        field=field,
        convert=lambda value: value,
        convert_frame=look_up,
        failed=lambda _value, new: new.isNull(),
        message=lambda value: F.concat(F.lit(message_prefix), text_or_null_word(value)),
    )


def custom_rule(stage: str, field: str, failed: Callable[[Column], Column], message: str) -> Rule:
    """A user-defined check. ``failed`` receives the column and may read others with ``F.col``.

    A NULL predicate counts as a failure, so a rule cannot make rows vanish.
    """
    return Rule(
        stage=stage,
        field=field,
        failed=lambda value, _new: F.coalesce(failed(value), F.lit(True)),
        message=lambda _value: F.lit(message),
    )
