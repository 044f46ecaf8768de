"""Upkeep of the stored tables: deleting expired bookings and merging small files.

Both put new rows in place of whole dates. The new rows are staged first, with a marker once they are complete; a run
that was stopped is ended by calling the job again, which takes up the staged rows where a marker shows them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.operators.validate import union_errors
from feedcheck.plans import flat, history
from feedcheck.sources import storage
from feedcheck.sources.schemas import CLEAN_BOOKINGS, CLEAN_CANCELLATIONS, FLAT_BOOKINGS

#: Stored tables that hold bookings, below the root that a flat-table run writes to.
BOOKING_TABLES = {
    "bookings_data": ("bookings/data", CLEAN_BOOKINGS),
    "cancellations_data": ("cancellations/data", CLEAN_CANCELLATIONS),
    "flat_data": ("flat/data", FLAT_BOOKINGS),
}
TARGET_FILE_BYTES = 128 << 20


def _journal(spark: SparkSession, root: str, job: str) -> str:
    """Folder of the job's unfinished run, or of a new one."""
    runs = sorted(int(name) for name in storage.list_dirs(spark, f"{root}/_{job}"))
    last = runs[-1] if runs else 0
    return f"{root}/_{job}/{last + (not runs or storage.path_exists(spark, f'{root}/_{job}/{last}/_DONE'))}"


def _once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows that `make` gave when this was first called for the path, also after a stop."""
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _replace_dates(spark: SparkSession, root: str, staging: str, schema: T.StructType, make: Callable[[], tuple[DataFrame, set[str]]],
                   write: Callable[[DataFrame, set[str]], None], arranged: bool = False) -> None:
    marker = f"{staging}/_DATES"
    if not storage.path_exists(spark, marker):
        rows, dates = make()
        if dates:
            storage.write_by_date(rows, f"{staging}/rows", "overwrite", arranged)
        storage.touch(spark, marker, json.dumps(sorted(dates)))
    if dates := set(json.loads(storage.read_marker(spark, marker))):
        write(storage.read_dated(spark, f"{staging}/rows", schema), dates)


def purge_finished_trips(spark: SparkSession, root: str, cutoff: str) -> DataFrame:
    """Delete all rows of bookings whose latest version returns before `cutoff` (UTC, yyyy-MM-dd HH:mm:ss).

    Returns rows_before and rows_after per table (`BOOKING_TABLES`) and date. Which bookings go is settled before
    anything is deleted. Dates without such rows aren't written.
    """
    journal = _journal(spark, root, f"purge-{cutoff.replace(':', '').replace(' ', 'T')}")
    tables = {name: (f"{root}/{path}", schema) for name, (path, schema) in BOOKING_TABLES.items()}

    def expired() -> DataFrame:
        current = history.current_bookings_frame(storage.read_dated(spark, *tables["bookings_data"]))
        return current.where(F.col("arrival_date") < F.to_timestamp(F.lit(f"{cutoff}+00:00"))).select("booking_id")

    ids, before, after = _once(spark, f"{journal}/expired", expired), [], []
    for name, (path, schema) in tables.items():
        def counts() -> DataFrame:
            """Rows of each date, and how many of them expire."""
            marked = storage.read_dated(spark, path, schema).join(ids.withColumn("expired", F.lit(True)), "booking_id", "left")
            return marked.groupBy("extraction_date").agg(F.count(F.lit(1)).alias("rows_before"), F.count("expired").alias("expired"))

        found = _once(spark, f"{journal}/{name}/before", counts)

        def remaining() -> tuple[DataFrame, set[str]]:
            dates = {r[0] for r in found.where("expired > 0").select("extraction_date").collect()}  # at most one per day
            rows = storage.read_dated(spark, path, schema).where(F.col("extraction_date").isin(*dates))
            return rows.join(ids, "booking_id", "left_anti").select(*schema.fieldNames()), dates

        def write(rows: DataFrame, dates: set[str]) -> None:
            filled = set(storage.stored_dates(spark, f"{journal}/{name}/rows"))
            storage.write_dates(rows, path, dates, overwrite=True, arranged=True, filled=filled)

        _replace_dates(spark, path, f"{journal}/{name}", schema, remaining, write)
        before.append(found.withColumn("output", F.lit(name)))
        after.append(storage.read_dated(spark, path, schema).groupBy("extraction_date").count().withColumn("output", F.lit(name)))
    storage.touch(spark, f"{journal}/_DONE")
    return union_errors(*before).join(union_errors(*after), ["output", "extraction_date"], "left").select(
        "output", "extraction_date", "rows_before", F.coalesce("count", F.lit(0)).alias("rows_after"))


def _one_task_per_file(rows: DataFrame, files: dict[str, int]) -> DataFrame:
    """The rows of these dates, partitioned so that each task writes one file: it sorts no more rows than fit there."""
    first = dict(zip(files, accumulate(files.values(), initial=0)))
    look_up = lambda numbers: F.create_map(*[F.lit(x) for item in numbers.items() for x in item])[F.col("extraction_date")]
    file = look_up(first) + F.pmod(F.hash(*rows.columns), look_up(files))
    return rows.repartitionById(sum(files.values()), file)


def compact_dates(spark: SparkSession, root: str, schema: T.StructType, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge each date's files into as few as files of `target_bytes` allow; returns extraction_date, rows, files.

    Dates that have no more files than that are left alone. A date's files are replaced only if the staged copy has the
    same rows, by their number and the sum of their hashes.
    """
    journal = _journal(spark, root, "compact")
    sizes = {date: storage.data_files(spark, storage.date_dir(root, date)) for date in storage.stored_dates(spark, root)}
    wanted = {date: max(1, math.ceil(sum(files) / target_bytes)) for date, files in sizes.items()}

    def digest(rows: DataFrame, dates: set[str]) -> list:
        own = rows.where(F.col("extraction_date").isin(*dates)).groupBy("extraction_date")
        return sorted(own.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*schema.fieldNames()).cast("decimal(38,0)"))).collect())

    def scattered() -> tuple[DataFrame, set[str]]:
        dates = {date for date, files in sizes.items() if len(files) > wanted[date]}
        rows = storage.read_dated(spark, root, schema).where(F.col("extraction_date").isin(*dates))
        return _one_task_per_file(rows, {date: wanted[date] for date in sorted(dates)}) if dates else rows, dates

    def write(rows: DataFrame, dates: set[str]) -> None:
        stored = dates & set(storage.stored_dates(spark, root))  # a stop while files are swapped can leave a date out
        if digest(rows, stored) != digest(storage.read_dated(spark, root, schema), stored):
            raise RuntimeError(f"rows under {root} have changed since they were staged; nothing was replaced")
        storage.replace_dates(_one_task_per_file(rows, {date: wanted.get(date, 1) for date in sorted(dates)}), root)

    _replace_dates(spark, root, journal, schema, scattered, write, arranged=True)
    storage.touch(spark, f"{journal}/_DONE")
    files = [(date, len(storage.data_files(spark, storage.date_dir(root, date)))) for date in storage.stored_dates(spark, root)]
    counts = storage.read_dated(spark, root, schema).groupBy("extraction_date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(spark.createDataFrame(files, "extraction_date string, files long"), "extraction_date")


# ---------------------------------------------------------------- jobs

PURGE_BEFORE = "2024-04-01 00:00:00"


def purge_stored_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store both clean tables and the flat table of all deliveries, then purge trips that ended before April 2024."""
    root = out_dir or storage.new_run_dir(spark, "purge_finished_trips")
    flat.flat_bookings(spark, tables_dir, root)
    return purge_finished_trips(spark, root, PURGE_BEFORE)
