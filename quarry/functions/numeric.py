"""Exact decimal helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import ColumnOrName, _col


def exact_mean(total: ColumnOrName, count: ColumnOrName, scale: int = 2,
               type_name: str = "decimal(12,2)") -> Column:
    """Mean as an exact decimal quotient, rounded half-up; NULL when the count is 0.

    Spark's decimal ``avg`` rounds at 6 places first, so the sum and the count are kept and
    divided here at 12 places before the final rounding.
    """
    num = _col(total).cast("decimal(28,2)")
    den = F.nullif(_col(count), F.lit(0)).cast("decimal(18,0)")
    return F.round(num / den, scale).cast(type_name)


def percent(part: ColumnOrName, whole: ColumnOrName, type_name: str = "decimal(6,2)") -> Column:
    """``100 * part / whole`` rounded half-up to 2 places; NULL when ``whole`` is 0."""
    num = _col(part).cast("decimal(20,0)") * F.lit(100)
    den = F.nullif(_col(whole), F.lit(0)).cast("decimal(20,0)")
    return F.round(num / den, 2).cast(type_name)


def round_half_even_double(c: ColumnOrName, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, ties to even (as pandas ``round``)."""
    return F.bround(_col(c), scale)
