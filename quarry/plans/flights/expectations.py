"""What a cleaned batch of flight bookings is expected to look like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.expectations import Expectation, about, check_expectations, share
from quarry.operators.timeline import TimelineBounds
from quarry.plans.flights.catalog import AIRLINES, UNKNOWN_CHANNEL

#: Usual shares of the accepted bookings; a batch may differ by MARGIN.
STATUS_SHARES = {"ON_TIME": 0.7278, "DELAYED": 0.1970, "CANCELLED": 0.0560, "DIVERTED": 0.0192}
GENDER_SHARES = {"M": 0.4912, "F": 0.4698, "X": 0.0390}
UNKNOWN_CHANNEL_SHARE, NO_AGE_SHARE, NO_NATIONALITY_SHARE = 0.0144, 0.0112, 0.0209
MARGIN = 0.05


def flight_expectations(typed: DataFrame, bounds: TimelineBounds = TimelineBounds()) -> DataFrame:
    """Check typed bookings (with their column ``accepted``) against all expectations."""
    fact, cancelled = F.col("accepted"), F.col("status") == "CANCELLED"

    def shares(column: str, usual: dict[str, float]) -> list[Expectation]:
        return [about(value, share(F.col(column) == value, of=fact), part, MARGIN) for value, part in usual.items()]

    def of_facts(value: Column) -> Column:
        return F.when(fact, value)

    lead = of_facts(F.timestamp_diff("SECOND", F.col("booking"), F.col("departure")) / 86400.0)
    residual = of_facts(F.when(~cancelled, F.timestamp_diff("SECOND", F.col("departure"), F.col("arrival")) / 60.0
                               - F.col("duration_min") - F.col("delay_min")))
    return check_expectations(typed, [
        Expectation("accepted", share(fact), 1, 1),
        Expectation("airlines", F.size(F.collect_set(of_facts(F.col("airline_code")))), len(AIRLINES), len(AIRLINES)),
        *shares("status", STATUS_SHARES),
        *shares("passenger_gender", GENDER_SHARES),
        about("unknown_channel", share(F.col("sales_channel") == UNKNOWN_CHANNEL, of=fact), UNKNOWN_CHANNEL_SHARE, MARGIN),
        about("no_age", share(F.col("passenger_age").isNull(), of=fact), NO_AGE_SHARE, MARGIN),
        about("no_nationality", share(F.col("passenger_nationality").isNull(), of=fact), NO_NATIONALITY_SHARE, MARGIN),
        Expectation("min_lead", F.min(lead), bounds.min_lead_days, bounds.max_lead_days),
        Expectation("max_lead", F.max(lead), bounds.min_lead_days, bounds.max_lead_days),
        Expectation("min_residual", F.min(residual), bounds.min_residual, bounds.max_residual),
        Expectation("max_residual", F.max(residual), bounds.min_residual, bounds.max_residual),
        *[Expectation(name, F.count_if(fact & (cancelled == F.col(column).isNotNull())), 0, 0)
          for name, column in (("arrival", "arrival"), ("duration", "duration_min"), ("delay", "delay_min"), ("seat", "seat"))],
    ])
