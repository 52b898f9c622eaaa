"""Profiles of the raw flight text before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import parse_int
from quarry.functions.text import is_blank, strip
from quarry.operators import profiling
from quarry.operators.timeline import add_readings, with_candidates
from quarry.plans.flights.validation import repair_timeline

DATE_COLUMNS = ["departure_datetime", "arrival_datetime", "booking_datetime"]


def blank_profile(raw: DataFrame) -> DataFrame:
    return profiling.profile_blanks(raw)


def cardinality_profile(raw: DataFrame) -> DataFrame:
    return profiling.profile_cardinality(raw)


def format_drift(raw: DataFrame) -> DataFrame:
    def lower_count(c: str):
        return F.count_if(~is_blank(c) & (F.col(c) != F.upper(F.col(c))))

    gender = strip("passenger_gender")
    return raw.agg(
        lower_count("origin_airport").alias("lower_origin"),
        lower_count("destination_airport").alias("lower_destination"),
        F.count_if(F.coalesce(F.col("ticket_price").contains(","), F.lit(False))).alias("comma_price"),
        F.count_if(F.coalesce(F.col("ticket_price_usd_est").contains(","), F.lit(False))).alias("comma_usd_price"),
        F.count_distinct(F.when(gender != "", gender)).alias("gender_spellings"),
    )


def date_ambiguity_profile(raw: DataFrame) -> DataFrame:
    """Per date column: blank values, and non-blank values with no, one or several readings."""
    aggs = []
    staged = with_candidates(raw.select(*DATE_COLUMNS), {c: f"{c}__readings" for c in DATE_COLUMNS})
    for c in DATE_COLUMNS:
        n = F.size(F.col(f"{c}__readings"))
        blank = is_blank(c)
        aggs += [F.count_if(blank).alias(f"{c}__blank"), F.count_if(~blank & (n == 0)).alias(f"{c}__none"),
                 F.count_if(~blank & (n == 1)).alias(f"{c}__one"), F.count_if(~blank & (n >= 2)).alias(f"{c}__several")]
    counts = staged.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__blank`, `{c}__none`, `{c}__one`, `{c}__several`" for c in DATE_COLUMNS)
    return counts.selectExpr(f"stack({len(DATE_COLUMNS)}, {pairs}) as (column_name, blank, none, one, several)")


def timeline_bounds(raw: DataFrame) -> DataFrame:
    """Bounds of the timing residual and the booking lead, learnt from unambiguous dates.

    A residual needs a row that isn't cancelled, one reading each of departure and arrival, and
    whole numbers for duration and delay. A lead needs one reading each of departure and booking,
    and must not be negative. A row counts as used if it gives either.
    """
    cancelled = F.upper(strip("status")) == "CANCELLED"
    staged = raw.select(F.coalesce(cancelled, F.lit(False)).alias("cancelled"), *DATE_COLUMNS,
                        (parse_int("duration_min", "int") + parse_int("delay_min", "int")).alias("planned"))
    staged = with_candidates(staged, {"departure_datetime": "dep", "arrival_datetime": "arr", "booking_datetime": "book"})
    d, a, b = (F.when(F.size(F.col(c)) == 1, F.get(F.col(c), 0)["value"]) for c in ("dep", "arr", "book"))
    lead = F.timestamp_diff("SECOND", b, d) / 86400.0
    # the conditions stay in the projection: a filter would be pushed below the readings and copy
    # their large expressions once per reference
    values = staged.select(
        F.when(~F.col("cancelled"), F.timestamp_diff("SECOND", d, a) / 60.0 - F.col("planned")).alias("residual"),
        F.when(lead >= 0, lead).alias("lead"))
    return values.agg(
        F.count_if(F.col("residual").isNotNull() | F.col("lead").isNotNull()).alias("rows_used"),
        *[f(c).cast("double").alias(f"{name}_{c}") for c in ("residual", "lead") for name, f in (("min", F.min), ("max", F.max))])


def timeline_resolution(raw: DataFrame) -> DataFrame:
    """Repaired rows with ``arrival_early`` and ``booking_late``: whether the arrival would lie
    before the departure, or the booking after it, if every date were read in its preferred order."""
    roles = {"departure": "departure_datetime", "arrival": "arrival_datetime", "booking": "booking_datetime"}
    repaired = repair_timeline(raw).withColumns({f"text_{role}": strip(c) for role, c in roles.items()})
    read = add_readings(repaired, {f"read_{role}": f"text_{role}" for role in roles})
    d, a, b = (F.col(f"read_{role}0") for role in roles)
    return read.select("record_id", *[F.col(f"t_{c}").alias(c) for c in (*roles, "candidate_count")],
                       F.coalesce(a < d, F.lit(False)).alias("arrival_early"), F.coalesce(b > d, F.lit(False)).alias("booking_late"))


def resolution_measures() -> dict[str, Column]:
    """Aggregates over ``timeline_resolution``, to be taken while its rows are written."""
    n = F.col("candidate_count")
    return {
        "rows_in": F.count(F.lit(1)), "resolved": F.count_if(n > 0), "single": F.count_if(n == 1), "several": F.count_if(n > 1),
        "max_candidates": F.coalesce(F.max(n), F.lit(0)), "naive_arrival_early": F.count_if(F.col("arrival_early")),
        "naive_booking_late": F.count_if(F.col("booking_late")),
    }


def spelling_variants(raw: DataFrame) -> DataFrame:
    airline = profiling.variants_by_key(raw, F.upper(strip("airline_code")), F.col("airline_name")).select(
        F.lit("airline_name").alias("field"), "normalised", "variants", "n_variants")
    gender = profiling.variants_by_key(raw, F.lower(strip("passenger_gender")), F.col("passenger_gender")).select(
        F.lit("passenger_gender").alias("field"), "normalised", "variants", "n_variants")
    return airline.unionByName(gender)
