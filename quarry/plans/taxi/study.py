"""The taxi study: fare models trained on the whole base, scores of every trip and a backtest.

Tables and models of a study lie under one root folder: ``base``, ``clustered``, ``models/<name>``,
``scored``, ``fare_metrics``, ``class_metrics``, ``confusion`` and ``forecasts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans.taxi import backtest
from quarry.plans.taxi.base import layout_equality
from quarry.plans.taxi.models import CATEGORICAL, HIGH_FARE, NUMERIC, training_rows
from quarry.session import cut_lineage
from quarry.sources.sinks import materialize, read_clustered, write_clustered

FARE_MODEL, CLASS_MODEL = "fare_regression", "high_fare_classifier"
LAST_TRAINING_MONTH, TEST_MONTH = 8, 11


class StudyRejected(RuntimeError):
    """A check between the steps of a study failed."""


def with_features(base: DataFrame) -> DataFrame:
    """Base trips with the feature columns of the fare models."""
    return base.withColumns({
        "distance": F.col("trip_distance").cast("double"), "passengers": F.col("passenger_count").cast("double"),
        "hour": F.col("pickup_hour"), "weekday": F.col("pickup_weekday"), "month": F.month("pickup_date").cast("int"),
        "vendor": F.col("vendor_id"), "origin": F.col("pickup_location_id"), "destination": F.col("dropoff_location_id"),
        "fare": F.col("fare_amount").cast("double"),
    })


def train_models(base: DataFrame, root: str, l2: float = 0.1) -> None:
    """Fit the fare regression and the high-fare classifier on the trips of January to August and
    store both by name. Raises ValueError if there are none with a plausible fare."""
    rows = training_rows(with_features(base).where(F.col("month") <= LAST_TRAINING_MONTH))
    rows = cut_lineage(rows.select(*NUMERIC, *CATEGORICAL, "fare", "high_fare"), "fare-training")
    if rows.isEmpty():
        raise ValueError("no trips of January to August to learn from")
    ml.save_model(ml.train_linear(rows, NUMERIC, CATEGORICAL, "fare", l2), root, FARE_MODEL)
    ml.save_model(ml.train_logistic(rows, NUMERIC, CATEGORICAL, "high_fare", l2), root, CLASS_MODEL)


def score_trips(base: DataFrame, root: str) -> DataFrame:
    """Score every base trip with both stored models, a row per trip.

    A vendor or zone that the models haven't seen, NULL included, has no weight of its own, so the
    trip is scored by its other features.
    """
    fare, high = (ml.load_model(root, name) for name in (FARE_MODEL, CLASS_MODEL))
    priced = fare.transform(with_features(base)).withColumnRenamed("prediction", "pred")
    made = [c for c in priced.columns if c.endswith(("__idx", "__vec"))] + ["features"]
    scored = ml.positive_probability(high.transform(priced.drop(*made)), "prob")
    return scored.select(
        "pickup_date", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance",
        F.col("fare").alias("actual"), "pred", F.abs(F.col("pred") - F.col("fare")).alias("abs_error"),
        (F.col("fare") >= HIGH_FARE).cast("int").alias("clase_real"), (F.col("pred") >= HIGH_FARE).cast("int").alias("clase_lineal"),
        (F.col("prob") >= 0.5).cast("int").alias("clase_logistica"), "prob")


def forecast_report(spark: SparkSession, forecasts: DataFrame) -> DataFrame:
    """Errors of every forecasting method; one without days has 0 days and NULLs."""
    methods = spark.createDataFrame([(m,) for m in backtest.FORECAST_METHODS], "method string")
    return methods.join(backtest.forecast_errors(forecasts), "method", "left").fillna(0, ["days"])


def run_study(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """Run the whole study over a trip base, keep every step's table under ``root`` and return the
    errors of the high-fare forecasts for November."""
    base = materialize(base, f"{root}/base")
    write_clustered(base, f"{root}/clustered", "pickup_date", ["pickup_location_id", "dropoff_location_id"])
    clustered = read_clustered(spark, f"{root}/clustered", "pickup_date", dt.date(2022, 1, 1), dt.date(2023, 1, 1))
    if layout_equality(base, clustered).where("not equal").count():
        raise StudyRejected("the clustered layout differs from the base")
    train_models(base, root)
    scored = materialize(score_trips(base, root), f"{root}/scored")
    tested = scored.where(F.month("pickup_date") == TEST_MONTH)
    backtest.regression_metrics(tested).write.parquet(f"{root}/fare_metrics")
    backtest.classifier_metrics(tested).write.parquet(f"{root}/class_metrics")
    backtest.confusion_matrix(tested).write.parquet(f"{root}/confusion")
    flagged = tested.select(F.col("pickup_date").alias("day"), *[F.col(f"clase_{m}").alias(m) for m in backtest.METHODS])
    forecasts = materialize(backtest.rolling_origin_forecast(flagged), f"{root}/forecasts")
    if backtest.forecast_window_check(forecasts, flagged).where("bad_windows + bad_rates > 0").count():
        raise StudyRejected("forecasts with incomplete windows or impossible rates")
    return forecast_report(spark, forecasts)
