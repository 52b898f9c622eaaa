"""Row validation and typing of raw flight bookings.

Every rule is a column expression, so all rules of all rows are evaluated in one narrow
stage. The only shuffle is the repeated-id rule: ids are counted with a partial (map-side)
aggregation, and only ids seen more than once are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import parse_int, parse_money, uuid_from_hex, uuid_hex
from quarry.functions.text import lookup, normalize_code, strip
from quarry.operators.timeline import TimelineBounds, resolve_timeline
from quarry.plans.flights.catalog import AIRLINES, GENDERS, RULES, STATUSES, UNKNOWN_CHANNEL


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _status() -> Column:
    return F.upper(strip("status"))


def repair_timeline(raw: DataFrame, bounds: TimelineBounds = TimelineBounds()) -> DataFrame:
    """Raw rows plus ``t_departure``, ``t_arrival``, ``t_booking`` and ``t_candidate_count``."""
    return resolve_timeline(raw, "departure_datetime", "arrival_datetime", "booking_datetime",
                            "duration_min", "delay_min", cancelled=_status() == "CANCELLED",
                            bounds=bounds, prefix="t_")


def _id_key() -> Column:
    parsed = parse_int("record_id")
    return F.coalesce(parsed.cast("string"), strip("record_id"))


def validate(raw: DataFrame, bounds: TimelineBounds = TimelineBounds()) -> DataFrame:
    """Raw rows with the repaired timeline, typed values, ``failed_rules`` and ``accepted``.

    The work is staged in projections (stripped text, then parsed values, then rules) so
    every expression reads already computed columns and no text is normalised twice.
    """
    timed = repair_timeline(raw, bounds).withColumn("_id_key", _id_key())

    repeated = (timed.groupBy("_id_key").count().where(F.col("count") > 1)
                .select("_id_key", F.lit(True).alias("_repeated")))
    timed = timed.join(repeated, "_id_key", "left")

    s = {c: f"s_{c}" for c in raw.columns}
    stripped = timed.select("*", *[strip(c).alias(s[c]) for c in raw.columns])
    S = lambda c: F.col(s[c])
    code = F.nullif(F.upper(S("airline_code")), F.lit(""))
    parsed = stripped.select(
        "*",
        parse_int(S("record_id")).alias("v_record_id"),
        code.alias("v_airline_code"),
        F.upper(S("flight_number")).alias("v_flight_number"),
        F.upper(S("origin_airport")).alias("v_origin"),
        F.upper(S("destination_airport")).alias("v_destination"),
        F.upper(S("status")).alias("v_status"),
        parse_int(S("duration_min"), "int").alias("v_duration_min"),
        parse_int(S("delay_min"), "int").alias("v_delay_min"),
        uuid_hex(S("passenger_id")).alias("_uuid_hex"),
        lookup(F.lower(S("passenger_gender")), GENDERS).alias("v_passenger_gender"),
        parse_int(S("passenger_age"), "int").alias("v_passenger_age"),
        F.nullif(F.upper(S("passenger_nationality")), F.lit("")).alias("v_passenger_nationality"),
        F.upper(S("payment_method")).alias("v_payment_method"),
        parse_money(S("ticket_price")).alias("v_ticket_price"),
        F.upper(S("currency")).alias("v_currency"),
        parse_money(S("ticket_price_usd_est")).alias("v_ticket_price_usd_est"),
        parse_int(S("bags_total"), "int").alias("v_bags_total"),
        parse_int(S("bags_checked"), "int").alias("v_bags_checked"),
    ).withColumns({
        "v_airline_name": lookup(F.col("v_airline_code"), AIRLINES),
        "v_passenger_id": uuid_from_hex(F.col("_uuid_hex")),
    })

    c = F.col
    status, duration, delay = c("v_status"), c("v_duration_min"), c("v_delay_min")
    origin, destination = c("v_origin"), c("v_destination")
    cancelled = status == "CANCELLED"
    checks = {
        "record_id": c("v_record_id") > 0,
        "airline": c("v_airline_name").isNotNull()
        & (F.lower(S("airline_name")) == F.lower(c("v_airline_name")))
        & c("v_flight_number").startswith(c("v_airline_code")),
        "airports": (F.length(origin) == 3) & (F.length(destination) == 3) & (origin != destination),
        "status_timeline": status.isin(*STATUSES) & (c("t_candidate_count") > 0),
        "duration_delay": F.when(cancelled, (S("duration_min") == "") & (S("delay_min") == "")).otherwise(
            (duration > 0) & (delay >= 0) & F.when(status == "DELAYED", delay > 0).otherwise(delay == 0)),
        "passenger": c("v_passenger_id").isNotNull() & c("v_passenger_gender").isNotNull()
        & ((S("passenger_age") == "") | c("v_passenger_age").between(0, 120))
        & (c("v_passenger_nationality").isNull() | (F.length(c("v_passenger_nationality")) == 2)),
        "payment_price": (c("v_payment_method") != "") & (c("v_ticket_price") >= 0)
        & (c("v_ticket_price_usd_est") >= 0) & (F.length(c("v_currency")) == 3),
        "bags": (c("v_bags_total") >= 0) & (c("v_bags_checked") >= 0) & (c("v_bags_checked") <= c("v_bags_total")),
        "repeated_id": c("_repeated").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(~_ok(checks[name]), F.lit(name)) for name in RULES]))

    return parsed.select(
        *[F.col(col) for col in raw.columns],
        failed.alias("failed_rules"),
        "v_record_id", "v_airline_code", "v_airline_name", "v_flight_number", "v_origin", "v_destination",
        F.col("t_departure").alias("v_departure"),
        F.col("t_arrival").alias("v_arrival"),
        F.col("t_booking").alias("v_booking"),
        F.col("t_candidate_count").alias("v_candidate_count"),
        "v_duration_min", "v_status", "v_delay_min",
        S("aircraft_type").alias("v_aircraft_type"),
        F.upper(S("cabin_class")).alias("v_cabin_class"),
        F.nullif(F.upper(S("seat")), F.lit("")).alias("v_seat"),
        "v_passenger_id", "v_passenger_gender", "v_passenger_age", "v_passenger_nationality",
        normalize_code(S("sales_channel"), UNKNOWN_CHANNEL).alias("v_sales_channel"),
        "v_payment_method", "v_ticket_price", "v_currency", "v_ticket_price_usd_est", "v_bags_total",
        "v_bags_checked",
    ).withColumn("accepted", F.size("failed_rules") == 0)


FACT_COLUMNS = [
    "record_id", "airline_code", "airline_name", "flight_number", "origin", "destination",
    "departure", "arrival", "booking", "candidate_count", "duration_min", "status", "delay_min",
    "aircraft_type", "cabin_class", "seat", "passenger_id", "passenger_gender", "passenger_age",
    "passenger_nationality", "sales_channel", "payment_method", "ticket_price", "currency",
    "ticket_price_usd_est", "bags_total", "bags_checked",
]


def typed_rows(validated: DataFrame) -> DataFrame:
    """Typed columns of validated rows under their fact names, with ``accepted`` kept."""
    return validated.select(*[F.col("v_" + c).alias(c) for c in FACT_COLUMNS], "failed_rules", "accepted")


def accepted_flights(raw: DataFrame, bounds: TimelineBounds = TimelineBounds()) -> DataFrame:
    """Typed facts of the rows that pass every rule: the input of all flight reports."""
    return typed_rows(validate(raw, bounds)).where("accepted").drop("failed_rules", "accepted")


def quarantined(raw: DataFrame, bounds: TimelineBounds = TimelineBounds()) -> DataFrame:
    """Raw rows that fail at least one rule, with the names of the failed rules."""
    return validate(raw, bounds).where(~F.col("accepted")).select(*raw.columns, "failed_rules")


def row_validation(raw: DataFrame) -> DataFrame:
    """One row per input row: ``record_id`` text, ``failed_rules`` and ``accepted``."""
    return validate(raw).select("record_id", "failed_rules", "accepted")
