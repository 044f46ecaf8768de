"""Content hash of a row, stable across reruns and re-sends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_row_bytes(*cols: Column) -> Column:
    """Length-prefixed encoding: ``0`` for NULL, else ``1<utf8 length>:<value>`` per column.

    The length prefix keeps ``("ab", "c")`` apart from ``("a", "bc")`` and NULL apart from ``""``.
    """
    pieces = [
        F.when(c.isNull(), F.lit("0")).otherwise(
            F.concat(F.lit("1"), F.octet_length(c).cast("string"), F.lit(":"), c)
        )
        for c in cols
    ]
    return F.concat(*pieces)


def row_sha256(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the canonical bytes of the given text columns."""
    return F.sha2(canonical_row_bytes(*cols), 256)
