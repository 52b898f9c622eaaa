"""Reports over accepted flight facts (output of ``validation.accepted_flights``).

Counts are passenger-flight records, not flights. Shares are ``100 x count / all records``
as decimal(6,2); sums of USD price are decimal(18,2) and means decimal(12,2), rounded
half-up from the exact quotient and skipping NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.calendar import month_name_es_of
from quarry.functions.numeric import exact_mean, percent
from quarry.operators.reports import band, count_where, share_by, status_counts, top_k
from quarry.plans.flights.catalog import STATUSES, UNKNOWN_NATIONALITY


def usd_sum(name: str = "usd_revenue", col: str = "ticket_price_usd_est") -> Column:
    return F.sum(col).cast("decimal(18,2)").alias(name)


def _sum_count(col: str, prefix: str) -> list[Column]:
    return [F.sum(col).alias(f"_{prefix}_sum"), F.count(col).alias(f"_{prefix}_n")]


def _mean(prefix: str, name: str) -> Column:
    return exact_mean(F.col(f"_{prefix}_sum"), F.col(f"_{prefix}_n")).alias(name)


def _finish(df: DataFrame, columns: list) -> DataFrame:
    return df.select(*columns)


def fact_summary(facts: DataFrame) -> DataFrame:
    agg = facts.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_id").alias("distinct_ids"),
        F.count_distinct("passenger_id").alias("passengers"),
        *_sum_count("ticket_price_usd_est", "usd"), *_sum_count("duration_min", "dur"),
        *_sum_count("delay_min", "delay"))
    return agg.select("records", "distinct_ids", "passengers",
                      F.col("_usd_sum").cast("decimal(18,2)").alias("usd_revenue"),
                      _mean("usd", "usd_mean"), _mean("dur", "mean_duration"), _mean("delay", "mean_delay"))


def distinct_flights(facts: DataFrame) -> DataFrame:
    keys = ["airline_code", "flight_number", "origin", "destination", "departure"]
    return facts.select(*keys).distinct().agg(F.count(F.lit(1)).alias("flights"))


def status_share(facts: DataFrame) -> DataFrame:
    return share_by(facts, ["status"]).select("status", "records", "share")


def top_destinations(facts: DataFrame, k: int = 5) -> DataFrame:
    shared = share_by(facts.withColumnRenamed("destination", "dest"), ["dest"], [usd_sum()])
    out = shared.select(F.col("dest").alias("destination"), "records", "share", "usd_revenue")
    return top_k(out, k, [F.desc("records"), F.asc("destination")])


def top_origins(facts: DataFrame, k: int = 5) -> DataFrame:
    out = facts.groupBy("origin").agg(F.count(F.lit(1)).alias("records"), usd_sum())
    return top_k(out, k, [F.desc("records"), F.asc("origin")])


def top_routes(facts: DataFrame, k: int = 5) -> DataFrame:
    out = facts.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("records"), usd_sum(), *_sum_count("duration_min", "dur"))
    out = out.select(F.concat_ws(" -> ", "origin", "destination").alias("route"), "origin", "destination",
                     "records", "usd_revenue", _mean("dur", "mean_duration"))
    return top_k(out, k, [F.desc("records"), F.asc("origin"), F.asc("destination")])


def airline_share(facts: DataFrame) -> DataFrame:
    return share_by(facts, ["airline_code"], [F.first("airline_name").alias("airline_name")]).select(
        "airline_code", "airline_name", "records", "share")


def airline_punctuality(facts: DataFrame) -> DataFrame:
    """Status counts per airline; the on-time share keeps cancellations in the denominator."""
    out = facts.groupBy("airline_code").agg(F.count(F.lit(1)).alias("total"),
                                            *status_counts(F.col("status"), STATUSES))
    return out.select("airline_code", "total", "on_time", "delayed", "cancelled", "diverted",
                      percent(F.col("on_time"), F.col("total")).alias("on_time_pct"))


def airline_delays(facts: DataFrame) -> DataFrame:
    out = facts.where(F.col("status") == "DELAYED").groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("delayed"), *_sum_count("delay_min", "delay"),
        F.min("delay_min").alias("min_delay"), F.max("delay_min").alias("max_delay"))
    return out.select("airline_code", "delayed", _mean("delay", "mean_delay"), "min_delay", "max_delay")


def airline_cancellations(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("airline_code").agg(F.count(F.lit(1)).alias("total"),
                                            count_where(F.col("status") == "CANCELLED", "cancelled"))
    return out.select("airline_code", "total", "cancelled", percent(F.col("cancelled"), F.col("total")).alias("cancel_pct"))


def airline_revenue(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("airline_code").agg(F.count(F.lit(1)).alias("records"),
                                            *_sum_count("ticket_price_usd_est", "usd"))
    return out.select("airline_code", "records", F.col("_usd_sum").cast("decimal(18,2)").alias("usd_revenue"),
                      _mean("usd", "usd_mean"))


def currency_amounts(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("currency").agg(F.count(F.lit(1)).alias("records"), *_sum_count("ticket_price", "loc"),
                                        usd_sum("usd_sum"))
    return out.select("currency", "records", F.col("_loc_sum").cast("decimal(18,2)").alias("local_sum"),
                      _mean("loc", "local_mean"), "usd_sum")


def cabin_summary(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("cabin_class").agg(F.count(F.lit(1)).alias("records"),
                                           *_sum_count("ticket_price_usd_est", "usd"),
                                           count_where(F.col("status") == "CANCELLED", "cancelled"))
    return out.select("cabin_class", "records", _mean("usd", "usd_mean"),
                      F.col("_usd_sum").cast("decimal(18,2)").alias("usd_revenue"), "cancelled")


def channel_share(facts: DataFrame) -> DataFrame:
    return share_by(facts, ["sales_channel"], [usd_sum()]).select("sales_channel", "records", "share", "usd_revenue")


def payment_share(facts: DataFrame) -> DataFrame:
    return share_by(facts, ["payment_method"], [usd_sum()]).select("payment_method", "records", "share",
                                                                    "usd_revenue")


def monthly_status_trend(facts: DataFrame) -> DataFrame:
    dated = facts.withColumn("year", F.year("departure").cast("int")).withColumn(
        "month", F.month("departure").cast("int"))
    out = dated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("records"),
                                             *status_counts(F.col("status"), STATUSES), usd_sum())
    return out.select("year", "month", month_name_es_of("month").alias("month_name"), "records", "on_time",
                      "delayed", "cancelled", "diverted", "usd_revenue")


LEAD_BANDS = [(0, 7, "0-7"), (8, 30, "8-30"), (31, 60, "31-60"), (61, 90, "61-90")]


def lead_time_bands(facts: DataFrame) -> DataFrame:
    """Band by calendar days between booking and departure dates; the mean uses whole minutes."""
    days = F.datediff(F.to_date("departure"), F.to_date("booking"))
    minutes = F.timestamp_diff("MINUTE", F.col("booking"), F.col("departure"))
    out = facts.select(band(days, LEAD_BANDS, "90+").alias("band"), minutes.alias("_minutes")).groupBy("band").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_minutes").alias("_m_sum"), F.count("_minutes").alias("_m_n"))
    mean_days = F.round(F.col("_m_sum").cast("decimal(28,2)")
                        / F.nullif(F.col("_m_n") * 1440, F.lit(0)).cast("decimal(18,0)"), 2).cast("decimal(12,2)")
    return out.select("band", "records", mean_days.alias("mean_lead_days"))


def baggage_summary(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("bags_total").agg(F.count(F.lit(1)).alias("records"), *_sum_count("bags_checked", "chk"))
    return out.select("bags_total", "records", _mean("chk", "mean_checked"))


def gender_share(facts: DataFrame) -> DataFrame:
    return share_by(facts.withColumnRenamed("passenger_gender", "gender"), ["gender"]).select(
        "gender", "records", "share")


def nationality_share(facts: DataFrame) -> DataFrame:
    labelled = facts.withColumn("nationality", F.coalesce("passenger_nationality", F.lit(UNKNOWN_NATIONALITY)))
    return share_by(labelled, ["nationality"]).select("nationality", "records", "share")


AGE_BANDS = [(None, 17, "<18"), (18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 60, "46-60")]


def age_bands(facts: DataFrame) -> DataFrame:
    labelled = facts.withColumn("age_band", band(F.col("passenger_age"), AGE_BANDS, "60+", missing="Desconocido"))
    return share_by(labelled, ["age_band"]).select("age_band", "records", "share")


def aircraft_summary(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("aircraft_type").agg(F.count(F.lit(1)).alias("records"), *_sum_count("duration_min", "dur"),
                                             *_sum_count("ticket_price_usd_est", "usd"))
    return out.select("aircraft_type", "records", _mean("dur", "mean_duration"), _mean("usd", "usd_mean"))


def top_destinations_by_revenue(facts: DataFrame, k: int = 5) -> DataFrame:
    out = facts.groupBy("destination").agg(F.count(F.lit(1)).alias("records"),
                                           *_sum_count("ticket_price_usd_est", "usd"))
    out = out.select("destination", "records", F.col("_usd_sum").cast("decimal(18,2)").alias("usd_revenue"),
                     _mean("usd", "usd_mean"))
    return top_k(out, k, [F.desc("usd_revenue"), F.asc("destination")])


def load_quality_summary(facts: DataFrame) -> DataFrame:
    """Counters that are all 0 when validation let no inconsistent row through."""
    return facts.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_id").alias("distinct_ids"),
        count_where(F.col("arrival") < F.col("departure"), "arrival_before_departure"),
        count_where(F.col("booking") > F.col("departure"), "booking_after_departure"),
        count_where(F.col("origin") == F.col("destination"), "same_airport"),
        count_where(F.col("bags_checked") > F.col("bags_total"), "checked_above_total"),
        count_where((F.col("ticket_price") < 0) | (F.col("ticket_price_usd_est") < 0), "negative_price"),
    )
