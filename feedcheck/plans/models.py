"""Models on the booking data: daily demand forecasts per destination and a cancellation-label
classifier for bookings whose terms have not arrived.

Both train on Spark: the forecast fits one small least-squares model per destination inside
``applyInPandas`` after the data is aggregated to one row per destination and day (a group is
bounded by the number of days); the classifier is a Spark ML pipeline (distributed L-BFGS).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.functions.timestamps import utc_date
from feedcheck.plans import history
from feedcheck.sources import feeds, storage

HORIZON_DAYS = 28
FORECAST_SCHEMA = "destination string, date date, forecast double, trained_days int"


def daily_series(current: DataFrame) -> DataFrame:
    """Bookings per destination and UTC booking day (one row per pair with bookings)."""
    return current.groupBy("destination", utc_date(F.col("booking_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"))


def _design(days: np.ndarray, origin: np.datetime64) -> np.ndarray:
    t = (days - origin).astype("timedelta64[D]").astype(float)
    weekday = ((days.astype("datetime64[D]").view("int64") + 3) % 7).astype(int)  # Monday = 0
    dummies = np.eye(7)[weekday][:, 1:]
    return np.column_stack([np.ones_like(t), t, dummies])


def _forecast_group(horizon: int, last_day: dt.date):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        destination = pdf["destination"].iloc[0]
        last, start = np.datetime64(last_day, "D"), np.datetime64(pdf["day"].min(), "D")
        days = np.arange(start, last + np.timedelta64(1, "D"), dtype="datetime64[D]")
        observed = pd.Series(pdf["bookings"].to_numpy(float), index=pd.to_datetime(pdf["day"]).to_numpy().astype("datetime64[D]"))
        y = observed.reindex(days, fill_value=0.0).to_numpy()          # days without bookings count 0
        x = _design(days, start)
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        future = np.arange(last + np.timedelta64(1, "D"), last + np.timedelta64(horizon + 1, "D"), dtype="datetime64[D]")
        predicted = np.clip(_design(future, start) @ coef, 0.0, None)
        return pd.DataFrame({"destination": destination, "date": future.astype("datetime64[D]").astype(object),
                             "forecast": predicted, "trained_days": len(days)})
    return fit


def forecast_frame(series: DataFrame, horizon: int = HORIZON_DAYS, last_day: dt.date | None = None) -> DataFrame:
    """Per destination: level + trend + weekday effects fitted on all days from its first booking to ``last_day``
    (the latest day of the series if not given), projected over the ``horizon`` days after it."""
    last_day = last_day or series.agg(F.max("day")).first()[0] or dt.date.today()
    known = series.where(F.col("day") <= F.lit(last_day))
    return known.groupBy("destination").applyInPandas(_forecast_group(horizon, last_day), FORECAST_SCHEMA)


LABEL_FEATURES = ("source", "destination")


def model_features(flat_current: DataFrame) -> DataFrame:
    return flat_current.select(
        "booking_id", "source", "destination", "cancellation_type",
        F.datediff(utc_date(F.col("departure_date")), utc_date(F.col("booking_date"))).cast("double").alias("lead_days"),
        F.datediff(utc_date(F.col("arrival_date")), utc_date(F.col("departure_date"))).cast("double").alias("nights"),
        F.dayofweek(utc_date(F.col("departure_date"))).cast("string").alias("departure_weekday"),
    )


def label_pipeline() -> Pipeline:
    categorical = list(LABEL_FEATURES) + ["departure_weekday"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + ["lead_days", "nights"], outputCol="features")
    label = StringIndexer(inputCol="cancellation_type", outputCol="label")
    model = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")
    return Pipeline(stages=indexers + [encoder, assembler, label, model])


def predict_labels(features: DataFrame, with_terms: DataFrame) -> DataFrame:
    """Train on bookings that have terms, predict the label of the others."""
    fitted = label_pipeline().fit(with_terms)
    labels = fitted.stages[-2].labels
    scored = fitted.transform(features)
    probability = vector_to_array("probability")
    return scored.select("booking_id", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                    F.col("prediction").cast("int") + 1).alias("predicted_type"),
                         F.array_max(probability).alias("probability"))


# ---------------------------------------------------------------- jobs

def daily_bookings_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bookings per destination for the 28 days after the delivered history."""
    last = feeds.booking_feed(spark, tables_dir).agg(F.max("extraction_date").cast("date")).first()[0]
    return forecast_frame(daily_series(history.current_frame(spark, tables_dir)), last_day=last)


def cancellation_type_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted cancellation label for current bookings whose terms have not arrived.

    Training reads the features many times, so they are stored first.
    """
    current = history.current_frame(spark, tables_dir)
    terms = history.current_terms_frame(history._clean_terms(spark, tables_dir))
    flat_current = history.flat_bookings_current_frame(current, terms)
    has_terms = terms.select("booking_id", F.lit(True).alias("has_terms"))
    stored = storage.new_run_dir(spark, "cancellation_type_model")
    model_features(flat_current).join(has_terms, "booking_id", "left").write.parquet(stored)
    features = spark.read.parquet(stored)
    with_terms = features.where(F.col("has_terms")).drop("has_terms")
    without = features.where(F.col("has_terms").isNull()).drop("has_terms")
    return predict_labels(without, with_terms)
