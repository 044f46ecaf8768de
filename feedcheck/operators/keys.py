"""Row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.hashing import row_sha256


def add_row_key(df: DataFrame, name: str = "rowKey") -> DataFrame:
    """Append a unique, non-null long per row (not contiguous, not ordered).

    Built from the partition index and the position within it, so no shuffle is needed. The
    value depends on how the input is split: generate it once, then persist or write the keyed
    rows before deriving several outputs from them.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def add_content_hash(df: DataFrame, columns: list[str], name: str = "row_hash") -> DataFrame:
    """Append the SHA-256 of the row's canonical bytes: equal rows share it across reruns."""
    return df.withColumn(name, row_sha256(*[F.col(c) for c in columns]))
