"""Cleaning operators: de-duplication and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import running_sum


def dedupe_rows(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Drop rows equal to an earlier one (in ``order``) on every column of ``cols``."""
    return df.groupBy(*cols).agg(F.min(order).alias(order)).select(*df.columns)


def dedupe_keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the first row per ``key`` in ``order``; a NULL key is one group.

    ``min_by`` aggregates partially on every task, so a key holding a large share of the rows
    is reduced before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("__row"))
    return picked.select(key, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def most_frequent(df: DataFrame, col: str) -> Column:
    """The most frequent non-NULL value, the smallest on a tie, as a scalar subquery."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    return counts.orderBy(F.desc("__n"), F.asc(col)).limit(1).select(col).scalar()


def impute_mode(df: DataFrame, col: str) -> DataFrame:
    """Fill NULLs with the most frequent value; unchanged when every value is NULL."""
    return df.withColumn(col, F.coalesce(F.col(col), most_frequent(df, col)))


def exact_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per ``by`` group (mean of the two middle values for an even
    count), as columns ``*by, median``.

    Rows are first reduced to (group, value, count), then a distributed prefix sum over the
    distinct values finds the middle ranks, so no group is ever gathered in one task.
    """
    by = list(by)
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    cum = running_sum(hist, [value], "__c", "__cum", by=by)
    if by:
        j = cum.join(hist.groupBy(*by).agg(F.sum("__c").alias("__n")), by)
    else:
        j = cum.withColumn("__n", hist.agg(F.sum("__c")).scalar())
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    before = F.col("__cum") - F.col("__c")
    hit_lo = (before < lo) & (lo <= F.col("__cum"))
    hit_hi = (before < hi) & (hi <= F.col("__cum"))
    agg = j.groupBy(*by).agg(F.max(F.when(hit_lo, F.col(value))).alias("__v1"),
                             F.max(F.when(hit_hi, F.col(value))).alias("__v2"))
    return agg.select(*by, ((F.col("__v1").cast("double") + F.col("__v2").cast("double")) / 2).alias("median"))


def impute_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fill NULLs with the group's median, then the overall median of the group-filled column."""
    medians = exact_median(df, col, [by]).select(F.col(by).alias("__gk"), F.col("median").alias("__gm"))
    filled = (df.join(medians, df[by].eqNullSafe(medians["__gk"]), "left")
              .withColumn(col, F.coalesce(F.col(col), F.col("__gm"))).drop("__gk", "__gm"))
    overall = exact_median(filled, col).select("median").scalar()
    return filled.withColumn(col, F.coalesce(F.col(col), overall)).select(*df.columns)
