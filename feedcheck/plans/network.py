"""The booked route network: airports linked by current bookings.

Nodes are airport codes, so the graph is bounded by the code space however many bookings there
are; edges are aggregated per route before any iteration starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.operators.graph import connected_components, weighted_pagerank
from feedcheck.plans import history


def route_edges(current: DataFrame) -> DataFrame:
    return current.groupBy(F.col("source").alias("src"), F.col("destination").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def route_components_frame(current: DataFrame) -> DataFrame:
    labels = connected_components(route_edges(current).select("src", "dst").checkpoint())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("code"), "component", "size")


def hub_rank_frame(current: DataFrame) -> DataFrame:
    ranks = weighted_pagerank(route_edges(current))
    ordered = Window.orderBy(F.col("rank").desc(), F.col("node").asc())  # one row per airport code
    return ranks.select(F.col("node").alias("code"), "rank", F.row_number().over(ordered).cast("int").alias("position"))


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_components_frame(history.current_frame(spark, tables_dir))


def airport_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hub_rank_frame(history.current_frame(spark, tables_dir))
