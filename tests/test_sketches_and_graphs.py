import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedcheck.operators.graph import connected_components, weighted_pagerank
from feedcheck.plans import approx, cleansing, history
from feedcheck.plans.approx import heavy_hitters


def test_heavy_hitters_against_exact_counts_with_a_hot_key(spark):
    rng = random.Random(7)
    # one key holds a third of the rows, a few hold 1-3 %, a long tail holds the rest
    values = ["HOT"] * 30000 + [f"K{i}" for i in range(5) for _ in range(900 + 600 * i)]
    values += [f"T{rng.randrange(5000)}" for _ in range(90000 - len(values))]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "destination string").repartition(8)
    got = {r.destination: r.approx_rows for r in heavy_hitters(df, "destination", 0.01).collect()}
    exact, n = Counter(values), len(values)
    for key, count in exact.items():
        if count >= 0.011 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_approx_reports_within_stated_error(spark, small_tables):
    clean = cleansing.clean_bookings_frame(spark, small_tables)
    exact = {r.date: r.n for r in clean.groupBy(F.date_format("booking_date", "yyyy-MM-dd").alias("date"))
             .agg(F.countDistinct("booking_id").alias("n")).collect()}
    approx_rows = {r.date: r.approx_bookings for r in approx.approx_distinct_per_day_frame(clean).collect()}
    assert set(approx_rows) == set(exact)
    assert all(abs(approx_rows[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    current = history.current_bookings_frame(clean)
    leads = {}
    for r in current.select("destination", F.datediff(F.to_date("departure_date"), F.to_date("booking_date")).alias("d")).collect():
        leads.setdefault(r.destination, []).append(r.d)
    for r in approx.approx_lead_time_quantiles_frame(current).collect():
        values = sorted(leads[r.destination])
        n = len(values)
        assert r.bookings == n
        for v, q in ((r.p50, 0.5), (r.p90, 0.9)):
            assert any(values[i] == v and abs((i + 1) - q * n) <= 0.01 * n + 1 for i in range(n))


def test_components_against_union_find(spark):
    edges = [("A", "B"), ("B", "C"), ("D", "E"), ("F", "F"), ("G", "C"), ("H", "I"), ("I", "J"), ("J", "H")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_pagerank_against_dense_power_iteration(spark):
    edges = [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "A", 1), ("D", "C", 5), ("C", "E", 1)]  # E is a sink
    got = {r.node: r.rank for r in weighted_pagerank(spark.createDataFrame(edges, "src string, dst string, w long")).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        sinks = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + sinks / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def weight(w):
        computed.add(1)
        return w

    edges = spark.createDataFrame([("A", "B", 2), ("B", "A", 1), ("B", "C", 1)], "src string, dst string, w long")
    assert weighted_pagerank(edges.withColumn("w", weight("w"))).count() == 3
    assert computed.value == 3


def test_distinct_bookings_are_estimated_from_rows_computed_once(spark):
    clean = spark.range(10).select(F.col("id").alias("booking_id"), F.timestamp_seconds(F.col("id") * 40_000).alias("booking_date"))
    counts = approx.approx_distinct_per_day_frame(clean)
    assert "Range (" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sum(r.approx_bookings for r in counts.collect()) == 10
