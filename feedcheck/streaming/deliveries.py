"""Streaming versions of the cleansing and of the running reports.

Deliveries arrive as files in a landing folder partitioned by ``extraction_date``. The file
source takes files oldest first, several per trigger. Every query keeps a checkpoint; with
``availableNow`` a run consumes what has arrived and stops, and a restart continues after the
last committed batch. Sinks are idempotent per batch (a folder of its own for each batch, or a full
replace of a small result), so a batch replayed after a failure does not double rows.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.functions.timestamps import utc_day_text, utc_timestamp_of_day
from feedcheck.operators.validate import validate
from feedcheck.plans import cleansing
from feedcheck.plans.flat import label_cancellation
from feedcheck.sources import feeds, storage
from feedcheck.sources.schemas import BOOKING_FIELDS, CLEAN_BOOKINGS, CLEAN_CANCELLATIONS, FLAT_BOOKINGS

BOOKING_FEED = T.StructType([T.StructField(c, T.StringType()) for c in BOOKING_FIELDS]
                            + [T.StructField("extraction_date", T.StringType())])
CANCELLATION_FEED = T.StructType([T.StructField(c, T.StringType()) for c in
                                  ("bookingid", "cancellation_type", "enddate", "extraction_date")])


def delivery_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("basePath", landing).parquet(landing))


def batch_row_keys(batch_id: int) -> F.Column:
    """Row keys unique across micro-batches: batch id in the top bits, then the partition index
    and the position in the partition (2^19 batches, 2^16 partitions, 2^28 rows each)."""
    within = F.monotonically_increasing_id()
    partition = F.shiftright(within, 33)
    position = within.bitwiseAND((1 << 28) - 1)
    return F.shiftleft(F.lit(batch_id).cast("long"), 44) + F.shiftleft(partition, 28) + position


def run_to_end(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# Files per micro-batch; a delivery may arrive in more files than that and spread over several batches.
DELIVERIES_PER_TRIGGER = 32


def ingest_deliveries(spark: SparkSession, bookings_landing: str, terms_landing: str, root: str,
                      files_per_trigger: int = DELIVERIES_PER_TRIGGER) -> None:
    """Cleanse each newly arrived delivery of both feeds once and store clean rows and errors."""
    def bookings_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = feeds.as_delivered_bookings(batch).withColumn("rowKey", batch_row_keys(batch_id))
        checked = cleansing.check_bookings(keyed, key="rowKey")
        cleansing.write_checked(checked, CLEAN_BOOKINGS.fieldNames(), f"{root}/bookings", "overwrite", batch=batch_id)

    def terms_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = feeds.as_delivered_cancellations(batch).withColumn("rowKey", batch_row_keys(batch_id))
        checked = cleansing.check_cancellations(keyed, key="rowKey")
        cleansing.write_checked(checked, CLEAN_CANCELLATIONS.fieldNames(), f"{root}/cancellations", "overwrite", batch=batch_id)

    for name, landing, schema, handler in (("bookings", bookings_landing, BOOKING_FEED, bookings_batch),
                                           ("cancellations", terms_landing, CANCELLATION_FEED, terms_batch)):
        query = (delivery_stream(spark, landing, schema, files_per_trigger).writeStream.foreachBatch(handler)
                 .option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(availableNow=True).start())
        run_to_end(query)


def clean_booking_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Clean booking rows of a delivery stream (no row key: keys need a batch id)."""
    delivered = feeds.as_delivered_bookings(delivery_stream(spark, landing, BOOKING_FEED, files_per_trigger))
    checked = validate(delivered.withColumn("rowKey", F.lit(None).cast("long")), cleansing.booking_rules())
    return checked.data


def bookings_per_day_stream(spark: SparkSession, landing: str, root: str) -> None:
    """Running clean bookings per UTC booking day; state in the checkpoint, result replaced per batch."""
    counts = (clean_booking_stream(spark, landing, DELIVERIES_PER_TRIGGER).groupBy(utc_day_text(F.col("booking_date")).alias("date"))
              .agg(F.count(F.lit(1)).alias("num_bookings")))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/result")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


DEDUP_ORDER = ("booking_date", "departure_date", "arrival_date", "source", "destination")


def dedup_stream(spark: SparkSession, landing: str, root: str, lateness: str = "7 days") -> None:
    """One row per (booking_id, delivery): the greatest copy and how many copies it stands for.

    The delivery date is the event time. Further files of a delivery count until one arrives that is ``lateness``
    younger; then its keys leave the state. Each batch stores the rows it changed; see ``dedup_result``.
    """
    clean = clean_booking_stream(spark, landing, DELIVERIES_PER_TRIGGER).withColumn(
        "delivered_at", utc_timestamp_of_day(F.col("extraction_date")))
    grouped = (clean.withWatermark("delivered_at", lateness)
               .groupBy("booking_id", "extraction_date", "delivered_at")
               .agg(F.max(F.struct(*DEDUP_ORDER)).alias("v"), F.count(F.lit(1)).alias("copies")))
    rows = grouped.select("booking_id", *[F.col(f"v.{c}").alias(c) for c in
                                           ("booking_date", "arrival_date", "departure_date", "source", "destination")],
                          "extraction_date", "copies")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    run_to_end(rows.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def dedup_result(spark: SparkSession, root: str) -> DataFrame:
    """The last stored state of each (booking_id, delivery)."""
    updates = spark.read.option("basePath", f"{root}/updates").parquet(f"{root}/updates")
    keys = ["booking_id", "extraction_date"]
    values = [c for c in updates.columns if c not in (*keys, "batch")]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return last.select(*keys, "v.*").select(*[c for c in updates.columns if c != "batch"])


def destination_windows_stream(spark: SparkSession, landing: str, root: str, lateness_days: int = 30) -> None:
    """Weekly (Monday 00:00 UTC) clean bookings per destination with a lateness limit.

    A row is late if its booking_date lies before the latest one of all earlier deliveries minus ``lateness_days``.
    Each batch stores its kept and late rows, counted, and the latest booking_date of each delivery.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("extraction_date", "destination", "booking_date").checkpoint()
        latest = F.max("booking_date").alias("latest")
        rows.groupBy("extraction_date").agg(latest).write.mode("overwrite").parquet(f"{root}/latest/batch={batch_id}")
        seen = spark.read.parquet(f"{root}/latest").where(F.col("batch") <= batch_id).groupBy("extraction_date").agg(F.max("latest").alias("latest"))
        earlier = Window.orderBy("extraction_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per delivery
        limits = seen.select(F.col("extraction_date").alias("delivery"), (F.max("latest").over(earlier) - F.expr(f"interval {24 * lateness_days} hours")).alias("limit"))
        late = F.coalesce(F.col("booking_date") < F.col("limit"), F.lit(False))
        # 1970-01-01 was a Thursday: shifting window starts by four days makes weeks start on Monday.
        week = F.window("booking_date", "7 days", "7 days", "4 days")
        counts = rows.join(limits, rows["extraction_date"].cast("string") == limits["delivery"].cast("string")).groupBy(week, "destination").agg(F.count_if(~late).alias("bookings"), F.count_if(late).alias("late_rows"))
        counts.select(F.col("window.start").alias("week_start"), "destination", "bookings", "late_rows").write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    run_to_end(clean_booking_stream(spark, landing, DELIVERIES_PER_TRIGGER).writeStream.foreachBatch(store)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def latest_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows per week and destination over all batches."""
    counts = spark.read.parquet(f"{root}/counts").groupBy("week_start", "destination").agg(F.sum("bookings").alias("bookings"))
    return counts.where("bookings > 0")


def late_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped as late per week and destination over all batches."""
    counts = spark.read.parquet(f"{root}/counts").groupBy("week_start", "destination").agg(F.sum("late_rows").alias("late_rows"))
    return counts.where("late_rows > 0")


# ---------------------------------------------------------------- bookings joined with late terms

WINDOW_DAYS = 5


def flat_rows_in_window(bookings: DataFrame, terms: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each booking row with each terms row of its id delivered on its date or up to `days` days later, labelled.

    A booking row without any stands once, with NULL terms.
    """
    b, t = bookings.alias("b"), terms.alias("t")
    later = F.datediff(F.to_date("t.extraction_date"), F.to_date("b.extraction_date"))
    joined = b.join(t, (F.col("b.booking_id") == F.col("t.booking_id")) & later.between(0, days), "left")
    rows = label_cancellation(joined.select("b.*", "t.cancellation_code", "t.end_date"))
    return rows.withColumnRenamed("end_date", "cancellation_end_date").select(*FLAT_BOOKINGS.fieldNames())


def flat_stream(spark: SparkSession, bookings_landing: str, terms_landing: str, root: str,
                files_per_trigger: int = DELIVERIES_PER_TRIGGER) -> None:
    """Take in what has arrived of both feeds, then join the booking dates that this can have changed.

    Both cleansed feeds are stored. Each run joins again, from these tables, the booking dates that have brought rows
    since the last run, or for which terms have come within `WINDOW_DAYS`, and replaces their flat rows. So it doesn't
    matter how far one feed is ahead of the other, or in how many files a delivery comes. After a stop, the next run
    joins the same dates again.
    """
    ingest_deliveries(spark, bookings_landing, terms_landing, root, files_per_trigger)
    tables = {"bookings": f"{root}/bookings/data", "terms": f"{root}/cancellations/data"}
    batches = {name: {batch: storage.stored_dates(spark, f"{path}/{batch}") for batch in storage.list_dirs(spark, path)} for name, path in tables.items()}
    marker = f"{root}/result/_JOINED"
    joined = json.loads(storage.read_marker(spark, marker)) if storage.path_exists(spark, marker) else {"bookings": [], "terms": []}
    changed = {name: {day for batch, days in batches[name].items() if batch not in joined[name] for day in days} for name in tables}
    near = lambda day: {str(dt.date.fromisoformat(day) - dt.timedelta(back)) for back in range(WINDOW_DAYS + 1)}
    dates = (changed["bookings"] | {d for day in changed["terms"] for d in near(day)}) & {day for days in batches["bookings"].values() for day in days}
    if dates:
        bookings, terms = storage.read_dated(spark, tables["bookings"], CLEAN_BOOKINGS), storage.read_dated(spark, tables["terms"], CLEAN_CANCELLATIONS)
        reach = [f(dates) for f in (min, max)]
        asked = bookings.where(F.col("extraction_date").isin(*dates))
        known = terms.where(F.to_date("extraction_date").between(F.to_date(F.lit(reach[0])), F.date_add(F.to_date(F.lit(reach[1])), WINDOW_DAYS)))
        storage.write_dates(flat_rows_in_window(asked, known), f"{root}/result", dates, overwrite=True)
    storage.touch(spark, marker, json.dumps({name: sorted(batches[name]) for name in tables}))


def flat_stream_result(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_dated(spark, f"{root}/result", FLAT_BOOKINGS)
