"""Data-quality checks and reconciliation. Each returns the violating rows (empty means the
check passes) or a small summary; none brings a table to the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, key: Sequence[str], skip_null_keys: bool = True) -> DataFrame:
    """Key values occurring more than once, with their count (partial aggregation first)."""
    base = df.where(~check_not_null_cond(key)) if skip_null_keys else df
    return base.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_not_null_cond(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                     allow_null: bool = False) -> DataFrame:
    """Orphan child keys with their row count. A NULL key is an orphan unless ``allow_null``."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias("__pk")).distinct()
    orphans = child.join(parents, child[child_key] == parents["__pk"], "left_anti")
    if allow_null:
        orphans = orphans.where(F.col(child_key).isNotNull())
    return orphans.groupBy(child_key).agg(F.count(F.lit(1)).alias("rows"))


def check_pattern(df: DataFrame, col: Column, regex: str) -> DataFrame:
    """Rows whose non-NULL value does not match ``regex``."""
    return df.where(col.isNotNull() & ~col.rlike(regex))


def check_constraints(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per (key, rule) violated. A NULL predicate passes, as a SQL CHECK does."""
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(pred, F.lit(True)), F.lit(name))
                                       for name, pred in rules.items()]))
    return df.select(F.col(key), F.explode(failed).alias("rule"))


def multiset_diff(left: DataFrame, right: DataFrame, cols: Sequence[str], left_name: str = "left_only",
                  right_name: str = "right_only") -> DataFrame:
    """Rows on one side only, counting duplicates; NULLs compare equal.

    Both sides are tagged +1 / -1 and summed per distinct row in a single aggregation, which
    is one shuffle with map-side combining, instead of two ``exceptAll`` passes.
    """
    tagged = left.select(*cols, F.lit(1).alias("__sign")).unionByName(right.select(*cols, F.lit(-1).alias("__sign")))
    counted = tagged.groupBy(*cols).agg(F.sum("__sign").alias("__net")).where(F.col("__net") != 0)
    return counted.select(
        *cols,
        F.when(F.col("__net") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("direction"),
        F.abs("__net").cast("bigint").alias("surplus"),
    )


def keyed_diff(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str], left_name: str = "missing_in_right",
               right_name: str = "missing_in_left") -> DataFrame:
    """Keys missing on either side, or present on both with some column different (NULL-safe)."""
    l = left.select(F.col(key).alias("__k"), *[F.col(c).alias("l_" + c) for c in cols], F.lit(True).alias("__l"))
    r = right.select(F.col(key).alias("__k"), *[F.col(c).alias("r_" + c) for c in cols], F.lit(True).alias("__r"))
    joined = l.join(r, "__k", "full")
    changed = F.array_compact(F.array(*[F.when(~F.col("l_" + c).eqNullSafe(F.col("r_" + c)), F.lit(c))
                                        for c in sorted(cols)]))
    kind = (F.when(F.col("__r").isNull(), F.lit(left_name)).when(F.col("__l").isNull(), F.lit(right_name))
            .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return joined.select(F.col("__k").alias(key), kind.alias("kind"),
                         F.when(kind == "changed", changed).otherwise(empty).alias("columns")).where(
        F.col("kind").isNotNull())


def reconcile_measures(left: DataFrame, right: DataFrame, measures: Mapping[str, Column],
                       type_name: str = "decimal(38,2)", left_name: str = "source_value",
                       right_name: str = "fact_value") -> DataFrame:
    """One row per named measure with both sides' values and a NULL-safe equality flag."""
    def one_side(df: DataFrame, name: str) -> DataFrame:
        row = df.agg(*[expr.cast(type_name).alias(m) for m, expr in measures.items()])
        pairs = ", ".join(f"'{m}', `{m}`" for m in measures)
        return row.selectExpr(f"stack({len(measures)}, {pairs}) as (measure, {name})")

    both = one_side(left, left_name).join(one_side(right, right_name), "measure")
    return both.withColumn("equal", F.col(left_name).eqNullSafe(F.col(right_name)))


def table_fingerprint(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and an order-free content hash: the sums of two independent 64-bit row hashes.

    Equal multisets of rows give equal values whatever the partitioning or row order.
    """
    row_text = F.to_json(F.struct(*[F.col(c) for c in cols]))
    h1 = F.xxhash64(row_text).cast("decimal(38,0)")
    h2 = F.conv(F.substring(F.sha2(row_text, 256), 1, 15), 16, 10).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("__h1"), F.sum(h2).alias("__h2"))
    return agg.select("rows", F.concat_ws(":", F.coalesce(F.col("__h1").cast("string"), F.lit("0")),
                                          F.coalesce(F.col("__h2").cast("string"), F.lit("0"))).alias("fingerprint"))


def join_fanout(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, measure: str) -> DataFrame:
    """Whether a left join of ``fact`` to ``dim`` keeps every fact row exactly once.

    The dimension is reduced to one count per key before the join, so the check never builds
    the fanned-out rows it is looking for.
    """
    per_key = dim.groupBy(F.col(dim_key).alias("__dk")).agg(F.count(F.lit(1)).alias("__n"))
    dup_keys = per_key.where(F.col("__n") > 1).select(F.count(F.lit(1)).alias("duplicate_keys"))
    matched = fact.join(per_key, fact[fact_key] == per_key["__dk"], "left").withColumn(
        "__m", F.coalesce(F.col("__n"), F.lit(0)))
    stats = matched.agg(
        F.count_if(F.col("__m") == 0).alias("unmatched_lines"),
        F.count_if(F.col("__m") > 1).alias("multi_matched_lines"),
        F.count(F.lit(1)).alias("__rows_before"),
        F.sum(F.greatest(F.col("__m"), F.lit(1))).alias("__rows_after"),
        F.sum(F.col(measure)).alias("__sum_before"),
        F.sum(F.col(measure) * F.greatest(F.col("__m"), F.lit(1))).alias("__sum_after"),
    )
    totals_equal = (F.col("__rows_before").eqNullSafe(F.col("__rows_after"))
                    & F.col("__sum_before").eqNullSafe(F.col("__sum_after").cast(fact.schema[measure].dataType)))
    return stats.select(dup_keys.scalar().alias("duplicate_keys"), "unmatched_lines", "multi_matched_lines",
                        totals_equal.alias("totals_equal"))


def check_expected_counts(counts: DataFrame, expected: Mapping[str, int], table: str = "table_name",
                          rows: str = "rows") -> DataFrame:
    """Tables whose row count differs from a fixed expectation (or is absent), as
    ``table_name, expected, actual``. ``counts`` has one row per table."""
    spark = counts.sparkSession
    want = spark.createDataFrame(list(expected.items()), "table_name string, expected bigint")
    got = counts.select(F.col(table).alias("table_name"), F.col(rows).cast("bigint").alias("actual"))
    return (want.join(got, "table_name", "left")
            .where(~F.col("expected").eqNullSafe(F.col("actual"))))


def check_calendar_coverage(calendar: DataFrame, dated: Mapping[str, DataFrame], date: str = "date") -> DataFrame:
    """How far each source's dates (its only column) lie in a calendar, a row per source.

    ``first_date`` and ``last_date`` bound the source, ``dates`` counts its different dates and
    ``missing`` those that the calendar lacks. NULLs don't count; a source without dates has 0.
    """
    sides = [df.toDF("date").select(F.lit(name).alias("source"), "date") for name, df in dated.items()]
    dates = reduce(DataFrame.unionByName, sides).where("date is not null").distinct()
    known = calendar.select(F.col(date).alias("date"), F.lit(True).alias("__known")).distinct()
    seen = dates.join(known, "date", "left").groupBy("source").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("dates"),
        F.count_if(F.col("__known").isNull()).alias("missing"))
    names = calendar.sparkSession.createDataFrame([(name,) for name in dated], "source string")
    return names.join(seen, "source", "left").fillna(0, ["dates", "missing"])


def check_enrichment(fact: DataFrame, parent: DataFrame, key: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Fact rows without exactly one parent, or whose copied ``attrs`` differ from the
    parent's (NULL equals NULL), with ``parents`` (the number of parent rows).

    The parent side is reduced to one row per key (count and one attribute set, combined
    map-side) before the join, so a repeated parent key cannot multiply fact rows.
    """
    key, attrs = list(key), list(attrs)
    per_key = parent.groupBy(*key).agg(
        F.count(F.lit(1)).alias("parents"),
        *[F.first(F.col(a), ignorenulls=False).alias(f"__p_{a}") for a in attrs])
    joined = fact.join(per_key, key, "left")
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"__p_{a}"))
    return (joined.where((F.coalesce(F.col("parents"), F.lit(0)) != 1) | differs)
            .select(*fact.columns, F.coalesce(F.col("parents"), F.lit(0)).alias("parents")))


def check_derived(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Rows where a stored column differs from its recomputation (NULL equals NULL), with
    the names of the differing columns in ``mismatched``."""
    flags = [F.when(~F.col(c).eqNullSafe(expr), F.lit(c)) for c, expr in derived.items()]
    return (df.withColumn("mismatched", F.array_compact(F.array(*flags)))
            .where(F.size("mismatched") > 0))
