"""Dashboard measures over accepted flight facts, evaluated under slicer filters.

``filters`` maps a slicer (``channel``, ``cabin``, ``destination``, ``status``, ``month``)
to its allowed values. A measure that must ignore the status slicer gets the other filters
in ``where`` and computes status conditions inside its aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_mean

SLICERS = {
    "channel": lambda: F.col("sales_channel"),
    "cabin": lambda: F.col("cabin_class"),
    "destination": lambda: F.col("destination"),
    "status": lambda: F.col("status"),
    "month": lambda: F.month("departure"),
}

TARGET = 0.80
LIGHTS = [(0.80, "VERDE", "#2E7D32"), (0.70, "AMARILLO", "#F9A825"), (None, "ROJO", "#C62828")]


def apply_filters(facts: DataFrame, filters: Mapping[str, Iterable] | None, ignore: Iterable[str] = ()) -> DataFrame:
    cond = F.lit(True)
    for name, allowed in (filters or {}).items():
        if name in ignore or allowed is None:
            continue
        cond = cond & SLICERS[name]().isin(*list(allowed))
    return facts.where(cond)


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(num / F.nullif(den, F.lit(0)).cast("double"), F.lit(0.0))


def kpi_by_slice(facts: DataFrame, filters: Mapping[str, Iterable] | None = None, by: str = "airline_code") -> DataFrame:
    rows = apply_filters(facts, filters)
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("records"), F.sum("ticket_price_usd_est").cast("decimal(18,2)").alias("usd_revenue"),
        F.avg(F.col("delay_min").cast("double")).alias("mean_delay"),
        F.avg(F.col("bags_total").cast("double")).alias("mean_bags"),
        F.avg(F.col("bags_checked").cast("double")).alias("mean_checked"),
        F.count_distinct("passenger_id").alias("unique_passengers"))
    avg_ticket = F.coalesce(exact_mean(F.col("usd_revenue"), F.col("records")), F.lit(0).cast("decimal(12,2)"))
    return agg.select(by, "records", "usd_revenue", avg_ticket.alias("avg_ticket"), "mean_delay", "mean_bags",
                      "mean_checked", "unique_passengers")


def kpi_status_rates(facts: DataFrame, filters: Mapping[str, Iterable] | None = None,
                     by: str = "airline_code") -> DataFrame:
    """On-time and cancelled counts replace any status slicer; rates divide by the total with
    the status slicer removed and the other slicers kept."""
    rows = apply_filters(facts, filters, ignore=["status"])
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("total_ignoring_status"),
                               F.count_if(F.col("status") == "ON_TIME").alias("on_time"),
                               F.count_if(F.col("status") == "CANCELLED").alias("cancelled"))
    return agg.select(by, "total_ignoring_status", "on_time", "cancelled",
                      _ratio(F.col("on_time"), F.col("total_ignoring_status")).alias("on_time_rate"),
                      _ratio(F.col("cancelled"), F.col("total_ignoring_status")).alias("cancel_rate"))


def kpi_target_status(facts: DataFrame, filters: Mapping[str, Iterable] | None = None,
                      by: str = "airline_code") -> DataFrame:
    rates = kpi_status_rates(facts, filters, by).select(by, F.col("on_time_rate").alias("rate"))
    rate = F.col("rate")
    light = F.when(rate >= LIGHTS[0][0], LIGHTS[0][1]).when(rate >= LIGHTS[1][0], LIGHTS[1][1]).otherwise(LIGHTS[2][1])
    colour = F.when(rate >= LIGHTS[0][0], LIGHTS[0][2]).when(rate >= LIGHTS[1][0], LIGHTS[1][2]).otherwise(LIGHTS[2][2])
    out = rates.select(by, "rate", F.lit(TARGET).alias("target"), (rate - F.lit(TARGET)).alias("deviation"),
                       light.alias("light"), colour.alias("colour"))
    return out.withColumn("label", F.format_string("%.2f %% - %s", F.col("rate") * 100, F.col("light")))


def kpi_date_drilldown(facts: DataFrame, filters: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Records and USD revenue per day with month, quarter, year and grand-total subtotals."""
    rows = apply_filters(facts, filters).select(
        F.year("departure").cast("int").alias("year"), F.quarter("departure").cast("int").alias("quarter"),
        F.month("departure").cast("int").alias("month"), F.dayofmonth("departure").cast("int").alias("day"),
        "ticket_price_usd_est")
    agg = rows.rollup("year", "quarter", "month", "day").agg(
        F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("records"),
        F.sum("ticket_price_usd_est").cast("decimal(18,2)").alias("usd_revenue"))
    level = (F.when(F.col("__gid") == 0, "day").when(F.col("__gid") == 1, "month").when(F.col("__gid") == 3, "quarter")
             .when(F.col("__gid") == 7, "year").otherwise("total"))
    return agg.select(level.alias("level"), "year", "quarter", "month", "day", "records", "usd_revenue")
