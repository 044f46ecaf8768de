"""Notices of changed trips: a re-sent booking with other dates or another route, found while deliveries stream in.

Each batch stores the booking versions that it brought and compares them with those that earlier batches stored. So what
is known about a booking outlasts restarts and has no time limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.plans.history import BOOKING_VERSION
from feedcheck.sources import storage
from feedcheck.streaming.deliveries import DELIVERIES_PER_TRIGGER, clean_booking_stream, run_to_end

TRIP_FIELDS = ("arrival_date", "departure_date", "source", "destination")


def changed_fields(old: str, new: str) -> Column:
    """Names of the trip fields in which two versions differ; empty if one of them is missing."""
    return F.concat_ws(",", *[F.when(F.col(f"{old}.{c}") != F.col(f"{new}.{c}"), c) for c in TRIP_FIELDS])


def new_versions(delivered: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Booking versions that `delivered` adds to the `earlier` ones, each with the version of the delivery before.

    `told` is the version of the same delivery as far as it was known. Rows older than a booking's latest known delivery
    are passed over.
    """
    keys, version = ["booking_id", "extraction_date"], F.struct(*BOOKING_VERSION)
    rows = delivered.groupBy(*keys).agg(F.max(version).alias("version")).withColumn("told", F.when(F.lit(False), F.col("version")))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*keys, "version", F.col("version").alias("told")))
    booking = Window.partitionBy("booking_id")
    rows = rows.repartition("booking_id").groupBy(*keys).agg(F.max("version").alias("version"), F.max("told").alias("told"))
    rows = rows.withColumn("last", F.max(F.when(F.col("told").isNotNull(), F.col("extraction_date"))).over(booking))
    rows = rows.withColumn("version", F.when(F.col("extraction_date") < F.col("last"), F.col("told")).otherwise(F.col("version")))
    rows = rows.where("version is not null").withColumn("previous", F.lag("version").over(booking.orderBy("extraction_date")))
    return rows.where("told is null or told <> version").drop("last")


def trip_changes_stream(spark: SparkSession, landing: str, root: str, files_per_trigger: int = DELIVERIES_PER_TRIGGER) -> None:
    """Compare each delivered booking with its latest earlier delivery and store notices, in a folder per batch.

    A delivery's version is its greatest row, so copies change nothing. If the rest of a delivery's files only comes in a
    later batch and changes the version, a corrected notice follows; one without changed fields takes the first back.
    Deliveries must arrive in date order: rows older than a booking's latest delivery are passed over, and so
    are rows without a delivery date.
    """
    versions = f"{root}/versions"

    def store(batch: DataFrame, batch_id: int) -> None:
        known = None
        if storage.list_dirs(spark, versions):
            known = spark.read.option("basePath", versions).parquet(versions).where(F.col("batch") < batch_id)
        new_versions(batch, known).write.mode("overwrite").parquet(f"{versions}/batch={batch_id}")
        found = spark.read.parquet(f"{versions}/batch={batch_id}").withColumn("changed_fields", changed_fields("previous", "version"))
        corrected = (changed_fields("told", "version") != "") & (changed_fields("previous", "told") != "")
        news = (F.col("changed_fields") != "") & (F.col("told").isNull() | (changed_fields("told", "version") != ""))
        values = [F.col(f"{side}.{c}").alias(f"{age}_{c}") for c in TRIP_FIELDS for age, side in (("old", "previous"), ("new", "version"))]
        found.where(news | corrected).select("booking_id", "extraction_date", "changed_fields", *values).write.mode("overwrite").parquet(f"{root}/notices/batch={batch_id}")

    clean = clean_booking_stream(spark, landing, files_per_trigger).where("extraction_date is not null")
    run_to_end(clean.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def trip_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per booking and delivery that changed its trip, after all corrections."""
    notices = spark.read.option("basePath", f"{root}/notices").parquet(f"{root}/notices")
    values = [c for c in notices.columns if c not in ("booking_id", "extraction_date", "batch")]
    last = notices.groupBy("booking_id", "extraction_date").agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return last.select("booking_id", "extraction_date", "v.*").where("changed_fields != ''")
