"""Column profiling in single aggregations over the raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_blank, strip


def _unpivot(df: DataFrame, cols: Sequence[str], value: str = "value") -> DataFrame:
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value))
                                         for c in cols])).alias("__kv")).select("__kv.*")


def profile_blanks(df: DataFrame, keep_zero: bool = False) -> DataFrame:
    """NULL-or-white-space count per column; columns with none are left out unless asked."""
    counts = df.agg(*[F.count_if(is_blank(c)).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, blanks)")
    long = long.select("column_name", F.col("blanks").cast("bigint"))
    return long if keep_zero else long.where(F.col("blanks") > 0)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct count of raw, non-blank values per column.

    Values are deduplicated per (column, value) first, with map-side combining, and only
    the distinct pairs are counted per column.
    """
    distinct_pairs = _unpivot(df, df.columns).groupBy("column_name", "value").agg(F.lit(1).alias("__one"))
    return distinct_pairs.groupBy("column_name").agg(
        F.count_if(~is_blank(F.col("value"))).alias("distinct_values"))


def profile_overview(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, columns and distinct count of each key column."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"),
                  *[F.count_distinct(k).alias(f"distinct_{k}") for k in keys])


def value_counts(df: DataFrame, col: Column | str, name: str = "value") -> DataFrame:
    return df.groupBy((F.col(col) if isinstance(col, str) else col).alias(name)).agg(F.count(F.lit(1)).alias("count"))


def variants_by_key(df: DataFrame, key: Column, value: Column, sep: str = " | ") -> DataFrame:
    """Sorted distinct stripped spellings per normalised key, joined into one string."""
    pairs = df.select(key.alias("normalised"), strip(value).alias("__v")).where(
        F.col("normalised").isNotNull() & (F.col("normalised") != "") & (F.col("__v") != ""))
    distinct_pairs = pairs.groupBy("normalised", "__v").agg(F.lit(1).alias("__one"))
    return distinct_pairs.groupBy("normalised").agg(
        F.array_join(F.sort_array(F.collect_list("__v")), sep).alias("variants"),
        F.count(F.lit(1)).alias("n_variants"))


def conditional_blanks(df: DataFrame, cond: Column, cols: Sequence[str]) -> DataFrame:
    """Blank counts per column inside and outside a condition."""
    inside = F.coalesce(cond, F.lit(False))
    aggs = []
    for c in cols:
        aggs += [F.count_if(inside & is_blank(c)).alias(f"{c}__in"), F.count_if(~inside & is_blank(c)).alias(f"{c}__out")]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__in`, `{c}__out`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, blank_inside, blank_outside)")
