"""Daily summaries, rolling rates and rolling-origin backtests of scored trips.

Scored rows carry ``day``, ``actual`` (fare), ``pred`` (regressed fare), ``prob`` (high-fare
probability) and the 0/1 flags ``real``, ``lineal`` and ``logistica``. Trips are reduced to
one row per day first; every window then runs over that small daily series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.operators import timeseries as ts

METHODS = ["real", "lineal", "logistica"]
FORECASTS = {"fc_baseline": "real_flags", "fc_lineal": "lineal_flags", "fc_logistica": "logistica_flags"}


def daily_counts(scored: DataFrame) -> DataFrame:
    """One row per day: trips and flagged counts per method (partial aggregation per task)."""
    return scored.groupBy("day").agg(F.count(F.lit(1)).alias("trips"),
                                     *[F.sum(F.col(m).cast("bigint")).alias(f"{m}_flags") for m in METHODS])


def daily_prediction_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"), F.round(F.avg("actual"), 2).alias("mean_actual"),
        F.round(F.avg("pred"), 2).alias("mean_pred"), F.round(F.avg("prob"), 4).alias("mean_prob"),
        F.round(F.avg((F.col("logistica") == F.col("real")).cast("double")), 4).alias("accuracy"))


def moving_average_daily(summary: DataFrame) -> DataFrame:
    return ts.moving_average(summary, {"ma_actual": "mean_actual", "ma_pred": "mean_pred",
                                       "ma_accuracy": "accuracy"})


def rolling_positive_rate(scored: DataFrame) -> DataFrame:
    return ts.rolling_rates(daily_counts(scored), METHODS)


def rolling_origin_forecast(scored: DataFrame) -> DataFrame:
    return ts.rolling_origin_forecast(daily_counts(scored), FORECASTS, "real_flags")


FORECAST_METHODS = {"baseline": "fc_baseline", "lineal": "fc_lineal", "logistica": "fc_logistica"}


def forecast_errors(forecast: DataFrame) -> DataFrame:
    return ts.forecast_errors(forecast, FORECAST_METHODS)


def forecast_window_check(forecast: DataFrame, scored: DataFrame) -> DataFrame:
    return ts.forecast_window_check(forecast, daily_counts(scored), ["actual_rate", *FORECASTS.keys()])


def test_rows(scored: DataFrame) -> DataFrame:
    """Scored rows of the November test month."""
    return scored.where(F.month("pickup_date") == 11)


def regression_metrics(scored: DataFrame) -> DataFrame:
    return ml.regression_metrics(test_rows(scored), "actual", "pred")


def classifier_metrics(scored: DataFrame) -> DataFrame:
    return ml.classifier_metrics(test_rows(scored), "clase_real", "clase_logistica", "prob")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    return ml.confusion_matrix(test_rows(scored), "clase_real", "clase_logistica")


def compare_predictions(regression: DataFrame, classifier: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Join regression and classifier scores on (id, pickup_date); threshold actual and
    regressed fares."""
    joined = regression.join(classifier, ["id", "pickup_date"], "inner")
    return joined.select("id", "pickup_date", "actual", "pred",
                         (F.col("actual") >= threshold).cast("int").alias("clase_real"),
                         (F.col("pred") >= threshold).cast("int").alias("clase_lineal"),
                         F.col("clase_logistica").cast("int").alias("clase_logistica"), "prob")


def classification_comparison(scored: DataFrame) -> DataFrame:
    """Per model: confusion counts against ``clase_real`` and the ratio metrics."""
    rows = test_rows(scored).selectExpr("clase_real",
                                        "stack(2, 'lineal', clase_lineal, 'logistica', clase_logistica) as (model, p)")
    agg = rows.groupBy("model").agg(*ml.confusion_counts(rows, "clase_real", "p"))
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    accuracy, precision, recall, f1 = ml.ratio_metrics(tp, tn, fp, fn)
    return agg.select("model", "tp", "tn", "fp", "fn", accuracy, precision, recall, f1)
