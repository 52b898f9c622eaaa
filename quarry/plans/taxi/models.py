"""The model sample, its splits, the fare models and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans.taxi.base import dashboard_rows

NUMERIC = ["distance", "passengers", "hour", "weekday", "month"]
CATEGORICAL = ["vendor", "origin", "destination"]
HIGH_FARE = 20.0


def sample_key(base: DataFrame):
    """``yyyy-MM-dd HH:mm:ss`` of the UTC pickup, distance to 2 places, origin and destination,
    joined by ``|``. Built from epoch seconds and decimals so every engine writes the same text."""
    secs = F.unix_seconds("pickup_datetime")
    day_secs = F.pmod(secs, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", (day_secs / 3600).cast("int"), F.pmod(day_secs / 60, 60).cast("int"),
                            F.pmod(day_secs, 60).cast("int"))
    stamp = F.concat_ws(" ", F.col("pickup_date").cast("string"), clock)
    return F.concat_ws("|", stamp, F.col("trip_distance").cast("decimal(38,2)").cast("string"),
                       F.col("pickup_location_id"), F.col("dropoff_location_id"))


def model_sample(base: DataFrame, modulus: int = 500) -> DataFrame:
    """Repeatable 1-in-``modulus`` sample of January-November base trips as the feature table.

    ``id`` is the SHA-256 of the whole trip row plus its occurrence number among identical
    rows, so it is stable across runs and unique even for repeated trips.
    """
    rows = ml.hash_sample(dashboard_rows(base), sample_key(base), modulus)
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in base.columns])), 256)
    rows = rows.withColumn("__h", row_hash).withColumn(
        "__occ", F.row_number().over(Window.partitionBy("__h").orderBy("__h")))
    return rows.select(
        F.concat_ws("-", F.substring("__h", 1, 32), F.col("__occ").cast("string")).alias("id"),
        "pickup_date",
        F.col("pickup_datetime").alias("order_time"),
        F.col("fare_amount").cast("double").alias("fare"),
        F.col("trip_distance").cast("double").alias("distance"),
        F.col("passenger_count").cast("double").alias("passengers"),
        F.col("pickup_hour").alias("hour"),
        F.col("pickup_weekday").alias("weekday"),
        F.month("pickup_date").cast("int").alias("month"),
        F.col("vendor_id").alias("vendor"),
        F.col("pickup_location_id").alias("origin"),
        F.col("dropoff_location_id").alias("destination"),
        F.month("pickup_date").isin(9, 10).alias("is_validation"),
    )


def temporal_split(sample: DataFrame) -> DataFrame:
    """Train January-August, validation September-October, test November."""
    m = F.month("pickup_date")
    return sample.withColumn("split", F.when(m <= 8, "train").when(m <= 10, "validation").when(m == 11, "test"))


def temporal_split_summary(sample: DataFrame) -> DataFrame:
    return temporal_split(sample).where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"), F.min("fare").alias("min_fare"), F.max("fare").alias("max_fare"))


def sequential_split(sample: DataFrame, fraction: float = 0.2) -> DataFrame:
    return ml.sequential_split(sample, ["order_time", "id"], fraction)


def training_rows(df: DataFrame, low: float = 2.0, high: float = 250.0) -> DataFrame:
    """Rows with a plausible fare, labelled ``high_fare`` (fare >= 20)."""
    return df.where(F.col("fare").between(low, high)).withColumn(
        "high_fare", (F.col("fare") >= HIGH_FARE).cast("double"))


def _train(sample: DataFrame) -> DataFrame:
    return training_rows(temporal_split(sample).where(F.col("split") == "train"))


def _test(sample: DataFrame) -> DataFrame:
    return temporal_split(sample).where(F.col("split") == "test")


def fare_regression(sample: DataFrame, l2: float = 0.1, train: DataFrame | None = None) -> DataFrame:
    """Fit ridge regression on training rows and score the November rows."""
    model = ml.train_linear(train if train is not None else _train(sample), NUMERIC, CATEGORICAL, "fare", l2)
    scored = model.transform(_test(sample))
    return scored.select("id", F.col("fare").alias("actual"), F.col("prediction"),
                         F.abs(F.col("prediction") - F.col("fare")).alias("abs_error"))


def high_fare_classifier(sample: DataFrame, l2: float = 0.1) -> DataFrame:
    model = ml.train_logistic(_train(sample), NUMERIC, CATEGORICAL, "high_fare", l2)
    scored = ml.positive_probability(model.transform(_test(sample)))
    return scored.select("id", (F.col("fare") >= HIGH_FARE).cast("int").alias("actual_class"),
                         (F.col("probability_1") >= 0.5).cast("int").alias("predicted_class"),
                         F.col("probability_1").alias("probability"))


def fare_boosted_trees(sample: DataFrame) -> DataFrame:
    """Boosted trees trained on the sequential train rows, stopping early on its test rows."""
    split = sequential_split(sample)
    fit_rows = training_rows(split).withColumn("is_holdout", F.col("split") == "test")
    model = ml.train_boosted_trees(fit_rows, NUMERIC, CATEGORICAL, "fare", "is_holdout")
    scored = model.transform(split.where(F.col("split") == "test"))
    return scored.select("id", F.col("fare").alias("actual"), "prediction")


def compare_linear_experiments(sample: DataFrame) -> DataFrame:
    """Three ridge variants scored on the same November rows, by MAE then name."""
    seq_train = training_rows(sequential_split(sample).where(F.col("split") == "train"))
    runs = {
        "temporal_l2_0.1": fare_regression(sample, 0.1),
        "temporal_l2_1.0": fare_regression(sample, 1.0),
        "sequential_l2_0.1": fare_regression(sample, 0.1, train=seq_train),
    }
    out = None
    for name, preds in runs.items():
        m = ml.regression_metrics(preds, "actual", "prediction").select(
            F.lit(name).alias("experiment"), F.round("mae", 5).alias("mae"), F.round("rmse", 5).alias("rmse"),
            F.round("r2", 5).alias("r2"))
        out = m if out is None else out.unionByName(m)
    return out.orderBy("mae", "experiment")

