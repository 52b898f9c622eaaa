"""Named expectations on a table, all measured in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Expectation(NamedTuple):
    """An aggregate that should lie from ``low`` to ``high``, both inclusive."""

    name: str
    measure: Column
    low: float
    high: float


def share(condition: Column, of: Column | None = None) -> Column:
    """Share of the rows, or of those that ``of`` picks, for which a condition holds; NULL of none."""
    picked = F.lit(True) if of is None else of
    return F.try_divide(F.count_if(picked & condition), F.count_if(picked))


def about(name: str, measure: Column, value: float, margin: float) -> Expectation:
    return Expectation(name, measure, value - margin, value + margin)


def check_expectations(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per expectation: ``expectation, low, high, actual, passed``.

    All measures are aggregates of a single scan. One that is NULL, for want of rows, fails.
    """
    measured = df.agg(*[e.measure.cast("double").alias(f"m{i}") for i, e in enumerate(expectations)])
    rows = [F.struct(F.lit(e.name).alias("expectation"), F.lit(float(e.low)).alias("low"), F.lit(float(e.high)).alias("high"),
                     F.col(f"m{i}").alias("actual")) for i, e in enumerate(expectations)]
    passed = F.coalesce(F.col("actual").between(F.col("low"), F.col("high")), F.lit(False))
    return measured.select(F.inline(F.array(*rows))).withColumn("passed", passed)
