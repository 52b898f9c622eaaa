"""Trips leaving and reaching each taxi zone per hour, kept up to date while trips arrive.

Every micro-batch writes its own counts under its number, and a reader adds them up. A batch that
is repeated after a stop replaces its counts, so nothing is lost or counted twice, and trips may
arrive in any order and however late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.taxi.base import valid_trips
from quarry.sources.tables import path_exists


def zone_movements(trips: DataFrame) -> DataFrame:
    """Departures and arrivals of valid trips per zone and hour (UTC)."""
    def moved(side: str, zone: str, time: str) -> Column:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)
        return F.struct(F.col(zone).alias("zone"), hour.alias("hour_start"), F.lit(int(side == "out")).alias("out"))

    ends = F.array(moved("out", "pickup_location_id", "pickup_datetime"), moved("in", "dropoff_location_id", "dropoff_datetime"))
    return valid_trips(trips).select(F.inline(ends)).groupBy("zone", "hour_start").agg(
        F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))


def follow_zone_flow(trips: DataFrame, target: str, checkpoint: str, once: bool = True):
    """Start counting a stream of trips into ``target``; returns the query handle.

    With ``once`` it takes the trips that are there and stops; otherwise it goes on. Either can be
    stopped and started again with the same ``checkpoint``.
    """
    def count_batch(batch: DataFrame, number: int) -> None:
        zone_movements(batch).write.mode("overwrite").parquet(f"{target}/batch={number}")

    writer = trips.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def read_zone_flow(spark: SparkSession, target: str) -> DataFrame:
    """The counts so far: ``zone, hour_start, departures, arrivals, net`` (arrivals less departures)."""
    schema = "zone string, hour_start timestamp, departures bigint, arrivals bigint"
    counted = spark.read.schema(schema).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], schema)
    return counted.groupBy("zone", "hour_start").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")).withColumn(
        "net", F.col("arrivals") - F.col("departures"))
