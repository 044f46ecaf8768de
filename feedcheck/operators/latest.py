"""Latest version per key, as a mergeable aggregate.

The state of a key is (greatest ordering struct, earliest date, set of delivery dates). Merging is
max / min / set union: associative, commutative and idempotent, so deliveries can be merged one at
a time, all at once, in any order or twice with the same result. Every aggregate has a partial
(map-side) step, so a key holding a large share of the rows is combined before the shuffle; the
date set is bounded by the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST = "latest"
FIRST_DATE = "first_date"
DATES = "dates"


def version_states(df: DataFrame, key: str, date: str, order: Sequence[str]) -> DataFrame:
    """One state row per key from raw rows: the latest (date, *order) struct, first date, dates."""
    return df.groupBy(key).agg(
        F.max(F.struct(F.col(date).alias(date), *[F.col(c) for c in order])).alias(LATEST),
        F.min(date).alias(FIRST_DATE),
        F.collect_set(date).alias(DATES),
    )


def merge_states(*states: DataFrame, key: str) -> DataFrame:
    """Merge state tables (stored state and new deliveries) into one state row per key."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy(key).agg(
        F.max(LATEST).alias(LATEST),
        F.min(FIRST_DATE).alias(FIRST_DATE),
        F.array_distinct(F.flatten(F.collect_list(DATES))).alias(DATES),
    )


def version_per_date(df: DataFrame, key: str, date: str, order: Sequence[str]) -> DataFrame:
    """One version per (key, date): the greatest ``order`` struct among that date's rows."""
    return (df.groupBy(key, date)
            .agg(F.max(F.struct(*[F.col(c) for c in order])).alias("version"))
            .select(key, date, *[F.col(f"version.{c}").alias(c) for c in order]))
