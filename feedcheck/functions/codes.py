"""Airport code check and cancellation-code labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly three ASCII capitals; one trailing line feed is tolerated and kept. ``\z`` is used
# instead of ``$`` because Java's ``$`` also accepts a trailing carriage return.
AIRPORT_CODE_PATTERN = r"^[A-Z]{3}\n?\z"

# Cancellation codes with a label; every other code, and no code, is not cancellable.
CANCELLATION_LABELS = {52: "free", 53: "cheap"}
NOT_CANCELLABLE = "not-cancellable"
CANCELLABLE_LABELS = ("free", "cheap")


def is_airport_code(c: Column) -> Column:
    """True for a well-formed code; NULL input gives FALSE (a NULL never passes)."""
    return F.coalesce(c.rlike(AIRPORT_CODE_PATTERN), F.lit(False))


def cancellation_label(code: Column, labels: dict[int, str] | None = None) -> Column:
    """Label of an int code: ``free`` for 52, ``cheap`` for 53, ``not-cancellable`` otherwise."""
    expr = None
    for value, label in (labels or CANCELLATION_LABELS).items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(NOT_CANCELLABLE)
