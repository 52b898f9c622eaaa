"""Report helpers reused by every grouped report: shares, status counts, bands and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import percent


def row_count(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar subquery, usable inside another plan.

    Spark runs the subquery once and ships the single value to the tasks, so a share never
    needs a join with a one-row table or a window over the whole result.
    """
    return df.select(F.count(F.lit(1))).scalar()


def share_by(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Column] = (),
             share_name: str = "share", count_name: str = "records") -> DataFrame:
    """Count per key, ``100 * count / all rows`` as decimal(6,2), and extra aggregate measures."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *measures)
    return grouped.withColumn(share_name, percent(F.col(count_name), row_count(df)))


def count_where(cond: Column, name: str) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)


def status_counts(status: Column, statuses: Sequence[str], names: Sequence[str] | None = None) -> list[Column]:
    """One conditional count per status, computed in the same aggregation pass."""
    names = names or [s.lower() for s in statuses]
    return [count_where(status == s, n) for s, n in zip(statuses, names)]


def band(value: Column, bands: Sequence[tuple[float | None, float | None, str]], otherwise: str,
         missing: str | None = None) -> Column:
    """Label of the first ``(low, high, label)`` band holding ``value`` (both ends inclusive)."""
    expr = None
    if missing is not None:
        expr = F.when(value.isNull(), F.lit(missing))
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a per-partition top-k merge."""
    return df.orderBy(*order).limit(k)
