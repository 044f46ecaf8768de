"""Text conversions with the feed's semantics, written so they never throw under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding white space, optional sign, decimal digits, optional fraction that is
# dropped (truncation toward zero). Anything else is not an integer.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"

# What a CSV reader with an ``int`` column accepts: an optionally signed digit string, nothing else.
PLAIN_INTEGER_TEXT = r"^[+-]?[0-9]+$"

INTEGRAL_TYPES = {"byte", "tinyint", "short", "smallint", "int", "integer", "long", "bigint"}


def empty_to_null(c: Column) -> Column:
    """An empty cell reads as NULL, as a CSV reader does; other text is kept as is."""
    return F.nullif(c, F.lit(""))


def text_to_integral(c: Column, type_name: str) -> Column:
    """Convert text to an integral type: trims, keeps the sign, truncates a fraction.

    Overflow, letters, exponents, hex and empty text give NULL. Text that starts and ends with a digit is cast as it is,
    and goes through the pattern only if that fails.
    """
    plain = F.substr(c, F.lit(1), F.lit(1)).between("0", "9") & F.substr(c, F.lit(-1)).between("0", "9")
    return F.coalesce(F.when(plain, c.try_cast(type_name)), F.regexp_extract(c, INTEGER_TEXT, 1).try_cast(type_name))


def checked_conversion(c: Column, type_name: str, source_is_text: bool = True) -> Column:
    """Non-throwing conversion of ``c`` to ``type_name`` (NULL when it cannot convert)."""
    if source_is_text and type_name.lower() in INTEGRAL_TYPES:
        return text_to_integral(c, type_name)
    return c.try_cast(type_name)


def csv_int(c: Column) -> Column:
    """Read a text cell the way a CSV ``int`` column does: plain digits in 32-bit range, else NULL."""
    return F.when(c.rlike(PLAIN_INTEGER_TEXT), c.try_cast("int"))


def text_or_null_word(c: Column) -> Column:
    """Value as text for error messages; NULL becomes the word ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))
