"""Forecasting the trips of every taxi zone by the hour.

A zone's usual trips per hour are scaled by how busy the hour of the week is over all zones, which
leaves enough trips for each estimate where single zones see few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.taxi.base import in_range
from quarry.sources.sinks import materialize

#: Expected trips that an hour of the week counts as having seen beside its own.
PRIOR_TRIPS = 100.0


def _hour_of_week(time: str | Column) -> Column:
    """Whole hours since a Thursday's midnight (UTC), modulo a week."""
    seconds = F.unix_seconds(F.col(time) if isinstance(time, str) else time)
    return F.pmod(F.floor(seconds / 3600), F.lit(168)).cast("int").alias("week_hour")


def fit_demand(base: DataFrame, start: dt.date, end: dt.date, root: str) -> None:
    """Learn from the trips picked up in ``[start, end)`` and store ``zones`` (mean trips per hour)
    and ``week`` (how busy each hour of the week is, 1 on average) under ``root``."""
    known = base.where(in_range("pickup_datetime", start, end))
    hours = (end - start).days * 24
    zones = known.groupBy(F.col("pickup_location_id").alias("zone")).agg((F.count("*") / F.lit(hours)).alias("hourly"))
    materialize(zones, f"{root}/zones")
    seen = known.groupBy(_hour_of_week("pickup_datetime")).agg(F.count("*").alias("trips"))
    usual = F.sum("trips").over(Window.partitionBy()) / 168
    every = base.sparkSession.range(168).select(F.col("id").cast("int").alias("week_hour"))
    week = every.join(seen, "week_hour", "left").fillna(0, ["trips"]).select(
        "week_hour", ((F.col("trips") + PRIOR_TRIPS) / (usual + PRIOR_TRIPS)).alias("busy"))
    materialize(week, f"{root}/week")


def forecast_demand(base: DataFrame, start: dt.date, end: dt.date, root: str) -> DataFrame:
    """The stored forecast of every known zone for every hour in ``[start, end)``, beside the trips
    that were made: ``zone, hour_start, trips, forecast``."""
    spark = base.sparkSession
    first, last = (int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) for d in (start, end))
    hours = F.explode(F.transform(F.sequence(F.lit(first), F.lit(last - 3600), F.lit(3600)), F.timestamp_seconds))
    grid = spark.read.parquet(f"{root}/zones").select("zone", "hourly", hours.alias("hour_start"))
    made = base.where(in_range("pickup_datetime", start, end)).groupBy(
        F.col("pickup_location_id").alias("zone"),
        F.timestamp_seconds(F.floor(F.unix_seconds("pickup_datetime") / 3600) * 3600).alias("hour_start")).agg(F.count("*").alias("trips"))
    rows = grid.withColumn("week_hour", _hour_of_week("hour_start")).join(spark.read.parquet(f"{root}/week"), "week_hour")
    return rows.join(made, ["zone", "hour_start"], "left").select(
        "zone", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), (F.col("hourly") * F.col("busy")).alias("forecast"))


def demand_errors(forecasts: DataFrame, root: str) -> DataFrame:
    """Root mean squared errors of the forecasts and of the zones' plain means."""
    rows = forecasts.join(forecasts.sparkSession.read.parquet(f"{root}/zones"), "zone")

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg((F.col("trips") - F.col(column)) ** 2))

    return rows.agg(rmse("forecast").alias("forecast_rmse"), rmse("hourly").alias("mean_rmse"),
                    F.sum("forecast").alias("forecast_trips"), F.sum("trips").alias("trips"))
