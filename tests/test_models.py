import datetime as dt
import random

from pyspark.sql import functions as F

from feedcheck.plans import models


def test_forecast_recovers_weekly_pattern_and_trend(spark):
    start = dt.date(2024, 1, 1)  # a Monday
    weekly = [10, 12, 14, 16, 18, 30, 5]
    rows = []
    for d in range(84):
        day = start + dt.timedelta(days=d)
        for dest, scale in (("AAA", 1.0), ("BBB", 2.0)):
            rows.append((dest, day, int(round(scale * (weekly[day.weekday()] + 0.1 * d)))))
    series = spark.createDataFrame(rows[: 2 * 56], "destination string, day date, bookings long")  # first 8 weeks
    got = {(r.destination, r.date): r.forecast for r in models.forecast_frame(series, horizon=28).collect()}
    held_out = {(dest, day): n for dest, day, n in rows[2 * 56:]}
    assert set(got) == set(held_out)
    errors = [abs(got[k] - held_out[k]) / max(held_out[k], 1) for k in held_out]
    assert sum(errors) / len(errors) < 0.05


def test_label_model_beats_majority_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        dest = rng.choice(["AAA", "BBB", "CCC"])
        label = {"AAA": "free", "BBB": "cheap", "CCC": "not-cancellable"}[dest] if rng.random() < 0.85 else rng.choice(
            ["free", "cheap", "not-cancellable"])
        rows.append((i, "SRC", dest, label, float(rng.randrange(1, 200)), float(rng.randrange(1, 14)), str(rng.randrange(1, 8))))
    df = spark.createDataFrame(rows, "booking_id long, source string, destination string, cancellation_type string, "
                                     "lead_days double, nights double, departure_weekday string")
    train, test = df.where(F.col("booking_id") % 5 != 0), df.where(F.col("booking_id") % 5 == 0)
    predicted = models.predict_labels(test, train).join(test.select("booking_id", "cancellation_type"), "booking_id")
    accuracy = predicted.where(F.col("predicted_type") == F.col("cancellation_type")).count() / test.count()
    majority = test.groupBy("cancellation_type").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.3


def test_label_model_reads_stored_features(spark, small_tables):
    files = models.cancellation_type_model(spark, small_tables).inputFiles()
    assert files and all("/cancellation_type_model-" in file for file in files)
