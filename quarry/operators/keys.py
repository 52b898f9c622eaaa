"""Distributed row numbering and prefix sums.

A ``row_number()`` or running sum over a window with no partition moves every row into one
task. Here the rows are split into ordered buckets, numbered (or summed) inside each bucket,
and shifted by the totals of all earlier buckets; only the per-bucket totals (one row per
bucket and group) meet in one place.

The bucket of a row is a pure function of its sort key: bucket bounds are taken once from
Spark's own range partitioning of the key columns and then applied as a binary search over
literal bounds. Both the per-bucket totals and the rows they are joined back to therefore
agree on every bucket, however often either side is recomputed (a range exchange samples
its input anew on every evaluation, so two range exchanges of the same rows can disagree).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def _key_bounds(df: DataFrame, keys: Sequence[str], n: int) -> list:
    """Lowest key of every range partition but the first, in ascending order (at most n - 1)."""
    key = F.struct(*keys).alias("__key")
    firsts = (df.select(key).repartitionByRange(n, "__key")
              .groupBy(F.spark_partition_id().alias("__p")).agg(F.min("__key").alias("__lo"))
              .orderBy("__p").collect())
    bounds = []
    for row in firsts[1:]:
        if not bounds or tuple(row[1]) != tuple(bounds[-1]):
            bounds.append(row[1])
    return bounds


def _bucket(df: DataFrame, keys: Sequence[str], bounds: list) -> Column:
    """Index of the bucket holding each row: the number of bounds at or below its key."""
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*keys)

    def literal(bound) -> Column:
        return F.struct(*[F.lit(v).cast(types[k]).alias(k) for k, v in zip(keys, bound)])

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= literal(bounds[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))

    return search(0, len(bounds))


def _bucketed(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    n = _partitions(df, partitions)
    bounds = _key_bounds(df, keys, n)
    return df.withColumn("__pid", _bucket(df, keys, bounds)).repartitionByRange(len(bounds) + 1, "__pid")


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` that follows ``order`` exactly (ties must be broken by ``order``)."""
    bucketed = _bucketed(df, order, partitions)
    local = bucketed.withColumn("__local_rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = bucketed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select(
        "__pid",
        (F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local_rn")).cast("bigint"))
            .drop("__pid", "__local_rn", "__off"))


def running_sum(df: DataFrame, order: Sequence[str], value: str, name: str, by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows up to and including this one in ``order``,
    separately per ``by`` group.

    Buckets follow (group, order), so a large group spans several buckets instead of landing
    in one task.
    """
    by = list(by)
    bucketed = _bucketed(df, [*by, *order], partitions)
    frame = Window.partitionBy("__pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumn("__run", F.coalesce(F.sum(value).over(frame), F.lit(0)))
    totals = bucketed.groupBy("__pid", *by).agg(F.sum(value).alias("__tot"))
    earlier = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *by, F.sum("__tot").over(earlier).alias("__off"))
    return (local.join(offsets, ["__pid", *by], "left")
            .withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + F.col("__run"))
            .drop("__pid", "__run", "__off"))
