"""The comparable trip base, quality counters, exploration reports and table layouts.

All time features are derived from epoch values, so they are UTC whatever the session time
zone is. Range filters on the pickup instant are literal comparisons and reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.calendar import utc_date, utc_hour
from quarry.functions.numeric import exact_mean
from quarry.operators import checks
from quarry.operators.reports import count_where, top_k

UTC = dt.timezone.utc
YEAR_START = dt.datetime(2022, 1, 1, tzinfo=UTC)
YEAR_END = dt.datetime(2023, 1, 1, tzinfo=UTC)

BASE_COLUMNS = ["pickup_date", "pickup_datetime", "dropoff_datetime", "vendor_id", "passenger_count", "trip_distance",
                "rate_code", "store_and_fwd_flag", "payment_type", "fare_amount", "total_amount", "tip_amount",
                "pickup_location_id", "dropoff_location_id", "pickup_hour", "pickup_weekday", "duration_seconds"]


def _instant(value) -> Column:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    return F.lit(value)


def in_range(col: str, start, end) -> Column:
    """Half-open ``start <= col < end``."""
    return (F.col(col) >= _instant(start)) & (F.col(col) < _instant(end))


def _zone_ok(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def valid_trips(trips: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Trips with pickup in ``[start, end)``, drop-off after pickup, positive distance, fare
    and total and both zones present; repeated rows stay."""
    return trips.where(
        in_range("pickup_datetime", start, end) & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & (F.col("total_amount") > 0)
        & _zone_ok("pickup_location_id") & _zone_ok("dropoff_location_id"))


def trip_time_features(df: DataFrame) -> DataFrame:
    """UTC pickup date, hour, weekday (Sunday = 1) and whole-second duration."""
    return df.select(
        utc_date("pickup_datetime").alias("pickup_date"), "*",
        utc_hour("pickup_datetime").alias("pickup_hour"),
        F.dayofweek(utc_date("pickup_datetime")).cast("int").alias("pickup_weekday"),
        F.floor((F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 1_000_000)
        .cast("bigint").alias("duration_seconds"),
    )


def trip_base(trips: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    valid = valid_trips(trips, start, end).withColumn("passenger_count", F.coalesce("passenger_count", F.lit(0)))
    return trip_time_features(valid).select(*BASE_COLUMNS)


def quality_counters(trips: DataFrame) -> DataFrame:
    """Overlapping data-quality counters and the pickup range, in one scan."""
    def non_positive(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) <= 0)

    def zone_missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return trips.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("pickup_datetime").isNull(), "pickup_null"),
        count_where(F.col("dropoff_datetime").isNull(), "dropoff_null"),
        count_where(F.col("dropoff_datetime") <= F.col("pickup_datetime"), "bad_duration"),
        count_where((F.col("pickup_datetime") < _instant(YEAR_START)) | (F.col("pickup_datetime") >= _instant(YEAR_END)),
                    "outside_2022"),
        count_where(non_positive("trip_distance"), "distance_non_positive"),
        count_where(non_positive("fare_amount"), "fare_non_positive"),
        count_where(non_positive("total_amount"), "total_non_positive"),
        count_where(zone_missing("pickup_location_id"), "pickup_zone_missing"),
        count_where(zone_missing("dropoff_location_id"), "dropoff_zone_missing"),
        count_where(F.col("passenger_count").isNull(), "passengers_null"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def _mean2(c: str) -> Column:
    return F.round(F.avg(F.col(c).cast("double")), 2)


def monthly_trip_stats(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per 2022 pickup month, over positive distance and fare: trips, means and an
    approximate median fare (rank error at most 1/accuracy of the month's rows)."""
    rows = trips.where(in_range("pickup_datetime", YEAR_START, YEAR_END) & (F.col("trip_distance") > 0)
                       & (F.col("fare_amount") > 0))
    return rows.groupBy(F.month(utc_date("pickup_datetime")).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), _mean2("trip_distance").alias("mean_distance"),
        _mean2("fare_amount").alias("mean_fare"), _mean2("total_amount").alias("mean_total"),
        F.round(F.percentile_approx(F.col("fare_amount").cast("double"), 0.5, accuracy), 2).alias("median_fare"))


def payment_type_stats(trips: DataFrame) -> DataFrame:
    rows = trips.where(in_range("pickup_datetime", YEAR_START, YEAR_END))
    return rows.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"),
                                            F.avg(F.col("tip_amount").cast("double")).alias("mean_tip"),
                                            F.avg(F.col("total_amount").cast("double")).alias("mean_total"))


def pruned_range_summary(base: DataFrame, start: dt.date, end: dt.date, zone: str | None = "161") -> DataFrame:
    """Trips, mean fare (2 dp) and exact fare sum for ``start <= pickup_date < end`` and one
    origin zone. The date range is required; it prunes day folders of a clustered layout."""
    if start is None or end is None:
        raise ValueError("a pickup_date range is required")
    rows = base.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(end)))
    if zone is not None:
        rows = rows.where(F.col("pickup_location_id") == zone)
    agg = rows.agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"))
    return agg.select("trips", exact_mean(F.col("fare_sum"), F.col("trips"), 2, "decimal(38,2)").alias("mean_fare"),
                      F.col("fare_sum").cast("decimal(38,9)").alias("fare_sum"))


def layout_equality(plain: DataFrame, clustered: DataFrame) -> DataFrame:
    measures = {"rows": F.count(F.lit(1)), "fare_sum": F.sum("fare_amount"), "total_sum": F.sum("total_amount"),
                "distance_sum": F.sum("trip_distance")}
    return checks.reconcile_measures(plain, clustered, measures, "decimal(38,9)", "plain_value",
                                     "clustered_value").select("measure", "plain_value", "clustered_value", "equal")


DASHBOARD_END = dt.date(2022, 12, 1)


def dashboard_rows(base: DataFrame) -> DataFrame:
    """Base trips picked up January to November."""
    return base.where(F.col("pickup_date") < F.lit(DASHBOARD_END))


def multi_grain_summary(base: DataFrame) -> DataFrame:
    """Trips and means by month, by origin zone and by hour in one aggregation (grouping sets)."""
    rows = dashboard_rows(base).select(F.month("pickup_date").cast("int").alias("month"),
                                       F.col("pickup_location_id").alias("zone"), F.col("pickup_hour").alias("hour"),
                                       "trip_distance", "fare_amount", "tip_amount")
    agg = rows.groupingSets([["month"], ["zone"], ["hour"]], "month", "zone", "hour").agg(
        F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
        F.avg(F.col("fare_amount").cast("double")).alias("mean_fare"),
        F.avg(F.col("tip_amount").cast("double")).alias("mean_tip"))
    grain = F.when(F.col("__gid") == 3, "month").when(F.col("__gid") == 5, "zone").otherwise("hour")
    return agg.select(grain.alias("grain"), "month", "zone", "hour", "trips", "mean_distance", "mean_fare", "mean_tip")


def grain_slice(summary: DataFrame, grain: str) -> DataFrame:
    key = {"month": "month", "zone": "zone", "hour": "hour"}[grain]
    return summary.where(F.col("grain") == grain).select(key, "trips", "mean_distance", "mean_fare", "mean_tip")


def top_zones(base: DataFrame, k: int = 10) -> DataFrame:
    counts = dashboard_rows(base).groupBy(F.col("pickup_location_id").alias("zone")).agg(
        F.count(F.lit(1)).alias("trips"))
    return top_k(counts, k, [F.desc("trips"), F.asc("zone")])
