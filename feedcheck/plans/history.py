"""Booking state across deliveries: current versions, history, changes, and audits on them.

Re-sent bookings (same booking_id in a later delivery) replace earlier versions. Everything here
is grouped by booking_id with partial aggregation first, so a hot id is combined map-side; the
only windows are per booking over its delivery dates, which are bounded by the number of days.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.functions.codes import cancellation_label
from feedcheck.functions.timestamps import utc_date, utc_day_text
from feedcheck.operators import latest
from feedcheck.plans import cleansing
from feedcheck.sources import feeds, storage

# Tie-break among different rows of one delivery: greatest by these, text by code point.
BOOKING_VERSION = ("booking_date", "departure_date", "arrival_date", "source", "destination")
BOOKING_COLUMNS = ("booking_id", "booking_date", "arrival_date", "departure_date", "source", "destination")
TERMS_VERSION = ("end_date", "cancellation_code")


# ---------------------------------------------------------------- current bookings

def current_bookings_from_states(states: DataFrame) -> DataFrame:
    return states.select(
        "booking_id",
        *[F.col(f"{latest.LATEST}.{c}").alias(c) for c in BOOKING_COLUMNS[1:]],
        F.col(latest.FIRST_DATE).alias("first_extraction_date"),
        F.col(f"{latest.LATEST}.extraction_date").alias("last_extraction_date"),
        F.size(latest.DATES).cast("long").alias("versions"),
    )


def current_bookings_frame(clean: DataFrame) -> DataFrame:
    """One row per booking_id: its latest delivered version, first and last delivery, versions."""
    return current_bookings_from_states(
        latest.version_states(clean, "booking_id", "extraction_date", BOOKING_VERSION))


def current_terms_from_states(states: DataFrame) -> DataFrame:
    code = F.col(f"{latest.LATEST}.cancellation_code")
    return states.select(
        "booking_id",
        code.alias("cancellation_code"),
        cancellation_label(code).alias("cancellation_type"),
        F.col(f"{latest.LATEST}.end_date").alias("end_date"),
        F.col(f"{latest.LATEST}.extraction_date").alias("last_extraction_date"),
        F.size(latest.DATES).cast("long").alias("terms_versions"),
    )


def current_terms_frame(clean_terms: DataFrame) -> DataFrame:
    """One row per booking_id with terms (orphans included): the latest terms and their label."""
    return current_terms_from_states(
        latest.version_states(clean_terms, "booking_id", "extraction_date", TERMS_VERSION))


class CurrentTable:
    """A stored table keyed by booking_id, upserted one or more deliveries at a time.

    Each merge writes a complete new state version, then a marker naming every delivery merged
    so far. A run stopped mid-merge leaves no marker, so the next run merges those deliveries
    again from the last marked version; because the merge is idempotent nothing is duplicated.
    """

    def __init__(self, spark: SparkSession, root: str, order: tuple[str, ...]):
        self.spark, self.root, self.order = spark, root.rstrip("/"), order

    def _all_versions(self) -> list[int]:
        return sorted(int(n) for n in storage.list_dirs(self.spark, f"{self.root}/state") if n.isdigit())

    def _versions(self) -> list[int]:
        return [v for v in self._all_versions()
                if storage.path_exists(self.spark, f"{self.root}/state/{v}/_MERGED")]

    def merged_dates(self) -> set[str]:
        versions = self._versions()
        if not versions:
            return set()
        path = f"{self.root}/state/{versions[-1]}/_MERGED"
        return set(json.loads(storage.read_marker(self.spark, path)))

    def states(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/state/{versions[-1]}")

    def merge(self, clean_rows: DataFrame) -> None:
        """Merge every delivery in ``clean_rows`` not merged yet (all of them in one pass)."""
        done = self.merged_dates()
        dates = sorted(r[0] for r in clean_rows.select("extraction_date").distinct().collect())
        todo = [d for d in dates if d not in done]
        if not todo:
            return
        delivered = clean_rows.where(F.col("extraction_date").isin(todo))
        new_states = latest.version_states(delivered, "booking_id", "extraction_date", self.order)
        stored = self.states()
        merged = new_states if stored is None else latest.merge_states(stored, new_states, key="booking_id")
        every = self._all_versions()  # an unmarked version is a leftover of an interrupted merge: skip it
        target = f"{self.root}/state/{(every[-1] + 1) if every else 0}"
        merged.write.parquet(target)
        storage.touch(self.spark, f"{target}/_MERGED", json.dumps(sorted(done | set(todo))))


# ---------------------------------------------------------------- history and changes

def booking_history_frame(clean: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of each booking with its validity interval."""
    per_date = latest.version_per_date(clean, "booking_id", "extraction_date", BOOKING_VERSION)
    by_date = Window.partitionBy("booking_id").orderBy("extraction_date")
    version = F.struct(*BOOKING_VERSION)
    changed = per_date.withColumn("previous", F.lag(version).over(by_date)).where(
        F.col("previous").isNull() | (F.col("previous") != version))
    return changed.select(
        *BOOKING_COLUMNS,
        F.col("extraction_date").alias("valid_from"),
        F.lead("extraction_date").over(by_date).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def delivery_change_summary_frame(clean: DataFrame) -> DataFrame:
    """Per delivery date: distinct bookings that are new, changed or unchanged versus before."""
    per_date = latest.version_per_date(clean, "booking_id", "extraction_date", BOOKING_VERSION)
    by_date = Window.partitionBy("booking_id").orderBy("extraction_date")
    version = F.struct(*BOOKING_VERSION)
    previous = F.lag(version).over(by_date)
    status = (F.when(previous.isNull(), "new").when(previous != version, "changed").otherwise("unchanged"))
    return (per_date.select("extraction_date", status.alias("status"))
            .groupBy("extraction_date", "status").agg(F.count(F.lit(1)).alias("bookings")))


def flat_bookings_current_frame(current: DataFrame, terms: DataFrame) -> DataFrame:
    """Current bookings left-joined to current terms: one labelled row per booking."""
    joined = current.join(terms.select("booking_id", "cancellation_type", "end_date"), "booking_id", "left")
    return joined.select(
        *BOOKING_COLUMNS,
        F.col("end_date").alias("cancellation_end_date"),
        F.coalesce(F.col("cancellation_type"), F.lit("not-cancellable")).alias("cancellation_type"),
    )


# ---------------------------------------------------------------- audits

def distinct_bookings_per_day_frame(current: DataFrame) -> DataFrame:
    return (current.groupBy(utc_day_text(F.col("booking_date")).alias("date"))
            .agg(F.count(F.lit(1)).alias("bookings")))


def duplicate_booking_audit_frame(clean: DataFrame) -> DataFrame:
    """Booking ids with more than one clean row: deliveries, versions and exact copies.

    Copies are merged first. Of the distinct rows, the first of each version and of each delivery counts for it.
    """
    distinct = clean.groupBy("booking_id", *BOOKING_VERSION, "extraction_date").agg(F.count(F.lit(1)).alias("n")).repartition("booking_id")
    by_version = Window.partitionBy("booking_id", *BOOKING_VERSION).orderBy("extraction_date")
    by_delivery = Window.partitionBy("booking_id", "extraction_date").orderBy(*BOOKING_VERSION)
    marked = distinct.select("booking_id", "n", F.row_number().over(by_version).alias("in_version"), F.row_number().over(by_delivery).alias("in_delivery"))
    return (marked.groupBy("booking_id").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("in_delivery") == 1).alias("deliveries"),
        F.count_if(F.col("in_version") == 1).alias("distinct_versions"),
        (F.sum("n") - F.count(F.lit(1))).alias("exact_copies"),
    ).where(F.col("rows") > 1))


def exact_duplicate_rows_frame(feed: DataFrame) -> DataFrame:
    """Delivered rows identical in all seven columns (NULL matches NULL) that occur twice or more.

    Hardly any rows are equal, so each is shuffled before counting, to as many tasks as bound what one must remember.
    """
    cols = list(BOOKING_COLUMNS) + ["extraction_date"]
    return (feed.repartition(feeds.tasks_for(feed), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def orphan_cancellation_audit_frame(clean: DataFrame, clean_terms: DataFrame) -> DataFrame:
    """Clean terms whose booking_id never arrived in any delivery (anti join, no row multiplication)."""
    ids = clean.select("booking_id")
    return (clean_terms.join(ids, "booking_id", "left_anti")
            .select("booking_id", "cancellation_code", "end_date", "extraction_date"))


def cancellations_per_booking_frame(current: DataFrame, clean_terms: DataFrame) -> DataFrame:
    counts = clean_terms.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    per_booking = current.select("booking_id").join(counts, "booking_id", "left")
    return (per_booking.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("terms_rows"))
            .agg(F.count(F.lit(1)).alias("bookings")))


def late_arrivals_frame(clean: DataFrame) -> DataFrame:
    delay = F.datediff(F.to_date("extraction_date"), utc_date(F.col("booking_date")))
    return (clean.select("extraction_date", delay.alias("d")).groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("d") >= 2, True)).alias("late_rows"),
        F.max("d").cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("d") < 0, True)).alias("early_rows"),
    ))


def bookings_without_terms_frame(current: DataFrame, clean_terms: DataFrame) -> DataFrame:
    with_terms = clean_terms.select("booking_id").distinct().withColumn("has_terms", F.lit(True))
    joined = current.select("booking_id", "destination").join(with_terms, "booking_id", "left")
    return (joined.groupBy("destination").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("has_terms").isNull(), True)).alias("without_terms"),
    ).withColumn("share", F.col("without_terms") / F.col("bookings")))


# ---------------------------------------------------------------- jobs

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.clean_bookings_frame(spark, tables_dir)


def _clean_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.clean_cancellations_frame(spark, tables_dir)


def current_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every delivery's clean bookings into a stored current table keyed by booking_id."""
    table = CurrentTable(spark, out_dir or storage.new_run_dir(spark, "current_bookings"), BOOKING_VERSION)
    table.merge(_clean(spark, tables_dir))
    return current_bookings_from_states(table.states())


def current_cancellation_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every delivery's clean terms into a stored current table keyed by booking_id."""
    table = CurrentTable(spark, out_dir or storage.new_run_dir(spark, "current_terms"), TERMS_VERSION)
    table.merge(_clean_terms(spark, tables_dir))
    return current_terms_from_states(table.states())


def booking_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Version history with validity intervals, stored as Parquet."""
    path = out_dir or storage.new_run_dir(spark, "booking_history")
    booking_history_frame(_clean(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def delivery_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_change_summary_frame(_clean(spark, tables_dir))


def flat_bookings_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current bookings with their current terms, stored as Parquet."""
    path = out_dir or storage.new_run_dir(spark, "flat_bookings_current")
    flat_current_frame(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def flat_current_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_bookings_current_frame(current_bookings_frame(_clean(spark, tables_dir)),
                                       current_terms_frame(_clean_terms(spark, tables_dir)))


def current_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bookings_frame(_clean(spark, tables_dir))


def distinct_bookings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_bookings_per_day_frame(current_frame(spark, tables_dir))


def duplicate_booking_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_booking_audit_frame(_clean(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicate_rows_frame(feeds.booking_feed(spark, tables_dir))


def orphan_cancellation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_cancellation_audit_frame(_clean(spark, tables_dir), _clean_terms(spark, tables_dir))


def cancellations_per_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations_per_booking_frame(current_frame(spark, tables_dir), _clean_terms(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals_frame(_clean(spark, tables_dir))


def bookings_without_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_without_terms_frame(current_frame(spark, tables_dir), _clean_terms(spark, tables_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

CURRENT_BOOKINGS_SQL = f"""
SELECT booking_id, booking_date, arrival_date, departure_date, source, destination,
       first_extraction_date, last_extraction_date, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY extraction_date DESC, booking_date DESC,
            departure_date DESC, arrival_date DESC, source DESC, destination DESC) AS pick,
         min(extraction_date) OVER (PARTITION BY booking_id) AS first_extraction_date,
         max(extraction_date) OVER (PARTITION BY booking_id) AS last_extraction_date,
         count(DISTINCT extraction_date) OVER (PARTITION BY booking_id) AS versions
  FROM ({cleansing.CLEAN_BOOKING_ROWS_SQL})
) WHERE pick = 1
"""

CURRENT_TERMS_SQL = f"""
SELECT booking_id, cancellation_code,
       CASE cancellation_code WHEN 52 THEN 'free' WHEN 53 THEN 'cheap' ELSE 'not-cancellable' END AS cancellation_type,
       end_date, last_extraction_date, terms_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY extraction_date DESC, end_date DESC,
            cancellation_code DESC) AS pick,
         max(extraction_date) OVER (PARTITION BY booking_id) AS last_extraction_date,
         count(DISTINCT extraction_date) OVER (PARTITION BY booking_id) AS terms_versions
  FROM ({cleansing.CLEAN_CANCELLATION_ROWS_SQL})
) WHERE pick = 1
"""

FLAT_BOOKINGS_CURRENT_SQL = f"""
SELECT b.booking_id, b.booking_date, b.arrival_date, b.departure_date, b.source, b.destination,
       t.end_date AS cancellation_end_date, coalesce(t.cancellation_type, 'not-cancellable') AS cancellation_type
FROM ({CURRENT_BOOKINGS_SQL}) b LEFT JOIN ({CURRENT_TERMS_SQL}) t USING (booking_id)
"""

DISTINCT_BOOKINGS_PER_DAY_SQL = f"""
SELECT strftime(booking_date, '%Y-%m-%d') AS date, count(*) AS bookings FROM ({CURRENT_BOOKINGS_SQL}) GROUP BY 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT booking_id, booking_date, arrival_date, departure_date, source, destination, extraction_date, count(*) AS copies
FROM booking_feed GROUP BY ALL HAVING count(*) >= 2
"""

ORPHAN_CANCELLATION_AUDIT_SQL = f"""
SELECT booking_id, cancellation_code, end_date, extraction_date FROM ({cleansing.CLEAN_CANCELLATION_ROWS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({cleansing.CLEAN_BOOKING_ROWS_SQL}) b WHERE b.booking_id = c.booking_id)
"""

CANCELLATIONS_PER_BOOKING_SQL = f"""
SELECT coalesce(n, 0) AS terms_rows, count(*) AS bookings
FROM ({CURRENT_BOOKINGS_SQL}) b
LEFT JOIN (SELECT booking_id, count(*) AS n FROM ({cleansing.CLEAN_CANCELLATION_ROWS_SQL}) GROUP BY 1) c USING (booking_id)
GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT extraction_date, count(*) AS rows, count(*) FILTER (WHERE d >= 2) AS late_rows,
       CAST(max(d) AS INTEGER) AS max_delay_days, count(*) FILTER (WHERE d < 0) AS early_rows
FROM (SELECT extraction_date, date_diff('day', CAST(booking_date AS DATE), CAST(extraction_date AS DATE)) AS d
      FROM ({cleansing.CLEAN_BOOKING_ROWS_SQL}))
GROUP BY 1
"""

DUPLICATE_BOOKING_AUDIT_SQL = f"""
SELECT booking_id, count(*) AS rows, count(DISTINCT extraction_date) AS deliveries,
       count(DISTINCT (booking_date, departure_date, arrival_date, source, destination)) AS distinct_versions,
       count(*) - count(DISTINCT (booking_date, departure_date, arrival_date, source, destination, extraction_date)) AS exact_copies
FROM ({cleansing.CLEAN_BOOKING_ROWS_SQL}) GROUP BY 1 HAVING count(*) > 1
"""

BOOKINGS_WITHOUT_TERMS_SQL = f"""
SELECT destination, count(*) AS bookings, count(*) FILTER (WHERE t.booking_id IS NULL) AS without_terms,
       count(*) FILTER (WHERE t.booking_id IS NULL) / count(*) AS share
FROM ({CURRENT_BOOKINGS_SQL}) b
LEFT JOIN (SELECT DISTINCT booking_id FROM ({cleansing.CLEAN_CANCELLATION_ROWS_SQL})) t USING (booking_id)
GROUP BY 1
"""
