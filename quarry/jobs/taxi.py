"""Taxi jobs over ``taxi_trips``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.taxi import base as tb
from quarry.plans.taxi import demand, models, study
from quarry.session import new_work_dir
from quarry.sources.sinks import materialize, read_clustered, write_clustered
from quarry.sources.tables import read_table
from quarry.streaming.flow import follow_zone_flow, read_zone_flow

SCORED_SCHEMA = (
    "pickup_date date, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_location_id string, dropoff_location_id string, "
    "trip_distance decimal(38,9), actual double, pred double, abs_error double, clase_real int, clase_lineal int, clase_logistica int, "
    "prob double")
LAYOUT_START, LAYOUT_END = dt.date(2022, 1, 1), dt.date(2023, 1, 1)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _base(spark, data_dir) -> DataFrame:
    return tb.trip_base(_trips(spark, data_dir))


def _sample(spark, data_dir) -> DataFrame:
    """The model sample, written once so that model fitting re-reads it instead of the trips."""
    return materialize(models.model_sample(_base(spark, data_dir)), new_work_dir(spark, "taxi-sample"))


def write_base(spark, data_dir, path: str) -> DataFrame:
    """Write the trip base to ``path``, replacing any previous table, and return it."""
    return materialize(_base(spark, data_dir), path, "overwrite")


def write_clustered_base(spark, data_dir, path: str) -> DataFrame:
    write_clustered(_base(spark, data_dir), path, "pickup_date", ["pickup_location_id", "dropoff_location_id"])
    return read_clustered(spark, path, "pickup_date", LAYOUT_START, LAYOUT_END)


def taxi_base_build(spark, data_dir):
    return write_base(spark, data_dir, new_work_dir(spark, "taxi-base"))


def taxi_quality_counters(spark, data_dir):
    return tb.quality_counters(_trips(spark, data_dir))


def monthly_trip_stats(spark, data_dir):
    return tb.monthly_trip_stats(_trips(spark, data_dir))


def payment_type_stats(spark, data_dir):
    return tb.payment_type_stats(_trips(spark, data_dir))


def taxi_clustered_layout(spark, data_dir):
    clustered = write_clustered_base(spark, data_dir, new_work_dir(spark, "taxi-clustered"))
    return clustered.select("pickup_date", "pickup_location_id", "dropoff_location_id", "fare_amount")


def pruned_range_summary(spark, data_dir, start=dt.date(2022, 6, 1), end=dt.date(2022, 7, 1), zone="161"):
    return tb.pruned_range_summary(_base(spark, data_dir), start, end, zone)


def layout_equality(spark, data_dir):
    plain = write_base(spark, data_dir, new_work_dir(spark, "taxi-base"))
    clustered = write_clustered_base(spark, data_dir, new_work_dir(spark, "taxi-clustered"))
    return tb.layout_equality(plain, clustered)


def multi_grain_summary(spark, data_dir):
    return tb.multi_grain_summary(_base(spark, data_dir))


def top_zones(spark, data_dir):
    return tb.top_zones(_base(spark, data_dir))


def taxi_model_sample(spark, data_dir):
    return models.model_sample(_base(spark, data_dir))


def temporal_split_summary(spark, data_dir):
    return models.temporal_split_summary(models.model_sample(_base(spark, data_dir)))


def sequential_split(spark, data_dir):
    return models.sequential_split(models.model_sample(_base(spark, data_dir))).select("id", "order_time", "split")


def train_fare_regression(spark, data_dir):
    return models.fare_regression(_sample(spark, data_dir))


def train_high_fare_classifier(spark, data_dir):
    return models.high_fare_classifier(_sample(spark, data_dir))


def train_fare_boosted_trees(spark, data_dir):
    return models.fare_boosted_trees(_sample(spark, data_dir))


def compare_linear_experiments(spark, data_dir):
    return models.compare_linear_experiments(_sample(spark, data_dir))


def taxi_scored_sample(spark, data_dir):
    """Every base trip scored by the stored fare models."""
    root = new_work_dir(spark, "taxi-scores")
    base = write_base(spark, data_dir, f"{root}/base")
    if base.isEmpty():
        return spark.createDataFrame([], SCORED_SCHEMA)
    study.train_models(base, root)
    return study.score_trips(base, root)


def taxi_study_run(spark, data_dir):
    """The whole study, from the trips to the errors of the high-fare forecasts."""
    return study.run_study(spark, _base(spark, data_dir), new_work_dir(spark, "taxi-study"))


def taxi_demand_forecast(spark, data_dir):
    """Hourly trips of every zone in November, forecast from the months before."""
    root = new_work_dir(spark, "taxi-demand")
    base = write_base(spark, data_dir, f"{root}/base")
    start, end = dt.date(2022, 11, 1), dt.date(2022, 12, 1)
    demand.fit_demand(base, LAYOUT_START, start, root)
    forecasts = materialize(demand.forecast_demand(base, start, end, root), f"{root}/forecasts")
    demand.demand_errors(forecasts, root).write.parquet(f"{root}/errors")
    return forecasts


def taxi_zone_flow(spark, data_dir):
    """Departures and arrivals per zone and hour, counted from the trips as a stream."""
    root = new_work_dir(spark, "taxi-flow")
    schema = _trips(spark, data_dir).schema
    # a pattern, since the plain path of a stream must be a folder and a table may be one file
    trips = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/taxi_trips.parquet*")
    follow_zone_flow(trips, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return read_zone_flow(spark, f"{root}/counts")
