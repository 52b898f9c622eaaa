"""Dimensional modelling: calendars, surrogate-key dimensions and idempotent fact appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import calendar as cal
from quarry.operators.keys import number_rows, running_sum


def calendar_observed(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per distinct date seen: key, year, half, quarter, month and Spanish name, day,
    weekday (Monday = 1) and Spanish name, ISO week and weekend flag."""
    d = F.col(date_col)
    return dates.select(d.alias("date")).where(d.isNotNull()).distinct().select(
        cal.date_key("date").alias("date_key"),
        F.col("date"),
        F.year("date").cast("int").alias("year"),
        F.when(F.month("date") <= 6, 1).otherwise(2).cast("int").alias("half"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        cal.month_name_es("date").alias("month_name"),
        F.dayofmonth("date").cast("int").alias("day"),
        cal.iso_weekday("date").alias("weekday"),
        cal.weekday_name_es("date").alias("weekday_name"),
        F.weekofyear("date").cast("int").alias("iso_week"),
        cal.is_weekend("date").alias("is_weekend"),
    )


def calendar_dense(bounds: DataFrame, low: str = "low", high: str = "high") -> DataFrame:
    """Every day from ``low`` to ``high`` of a one-row frame; empty when either is NULL.

    The span is a bounded number of days, so it is generated as one sequence and exploded.
    """
    days = bounds.where(F.col(low).isNotNull() & F.col(high).isNotNull()).select(
        F.explode(F.sequence(F.col(low), F.col(high), F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    return days.select(
        cal.date_key(d).alias("date_key"), d,
        F.year(d).cast("int").alias("year"),
        F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("iso_year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        cal.iso_weekday(d).alias("iso_weekday"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.trunc(d, "year").alias("year_start"),
        cal.is_weekend(d).alias("is_weekend"),
    )


def extend_dimension(existing: DataFrame, batch_keys: DataFrame, natural_key: str = "natural_key",
                     surrogate_key: str = "surrogate_key") -> DataFrame:
    """Existing members unchanged plus unseen natural keys with new surrogate keys above the
    current maximum (type-0 dimension).

    Keys are compared stripped and case-folded. New members are numbered by a rank over the
    new keys only, which are the (usually small) difference between batch and dimension.
    """
    norm = F.lower(F.trim(F.col(natural_key)))
    current = existing.select(natural_key, surrogate_key)
    known = current.select(norm.alias("__nk"))
    new = (batch_keys.select(F.trim(F.col(natural_key)).alias(natural_key)).where(F.col(natural_key) != "")
           .withColumn("__nk", F.lower(F.col(natural_key)))
           .groupBy("__nk").agg(F.min(natural_key).alias(natural_key))
           .join(known, "__nk", "left_anti"))
    offset = F.coalesce(current.select(F.max(surrogate_key)).scalar(), F.lit(0))
    numbered = number_rows(new, ["__nk"], "__rank").select(
        F.col(natural_key), (offset + F.col("__rank")).cast("bigint").alias(surrogate_key))
    return current.unionByName(numbered)


def extend_dimensions(existing: DataFrame, batch_keys: DataFrame, dimension: str = "dimension",
                      natural_key: str = "natural_key", surrogate_key: str = "surrogate_key",
                      exact: bool = False) -> DataFrame:
    """``extend_dimension`` for many dimensions at once, on long tables of
    (dimension, natural key[, surrogate key]); returns only the new members.

    All dimensions are numbered in one pass: a distributed prefix sum per dimension ranks the
    new keys, and each dimension's current maximum (one row per dimension) is added. With
    ``exact`` the keys are already clean: they are compared as they stand, and a blank one is a
    member like any other.
    """
    norm = F.col(natural_key) if exact else F.lower(F.trim(F.col(natural_key)))
    known = existing.select(dimension, norm.alias("__nk"))
    if not exact:
        batch_keys = batch_keys.select(dimension, F.trim(F.col(natural_key)).alias(natural_key)).where(F.col(natural_key) != "")
    new = (batch_keys.where(F.col(natural_key).isNotNull()).select(dimension, natural_key)
           .withColumn("__nk", norm)
           .groupBy(dimension, "__nk").agg(F.min(natural_key).alias(natural_key))
           .join(known, [dimension, "__nk"], "left_anti"))
    ranked = running_sum(new.withColumn("__one", F.lit(1)), ["__nk"], "__one", "__rank", by=[dimension])
    offsets = existing.groupBy(dimension).agg(F.max(surrogate_key).alias("__off"))
    return ranked.join(offsets, dimension, "left").select(
        dimension, natural_key,
        (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__rank")).cast("bigint").alias(surrogate_key))


def append_new_facts(existing_ids: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into rows whose ``key`` is new and rows already loaded (anti / semi join)."""
    ids = existing_ids.select(key).distinct()
    return batch.join(ids, key, "left_anti"), batch.join(ids, key, "left_semi")


def first_attributes(rows: DataFrame, key: str, attributes: Sequence[str], order: str) -> DataFrame:
    """One row per ``key`` with the attributes of its first row by ``order``, NULLs included.

    ``conflicts`` names the attributes, in the given order, for which the rows of a key hold more
    than one value besides NULL; it is empty where they agree.
    """
    differs = [F.when(F.min(a) != F.max(a), F.lit(a)) for a in attributes]
    return rows.groupBy(key).agg(F.min_by(F.struct(*attributes), order).alias("__first"),
                                 F.array_compact(F.array(*differs)).alias("conflicts")).select(key, "__first.*", "conflicts")


def resolve_keys(facts: DataFrame, roles: Mapping[str, tuple[DataFrame, str]], natural_key: str = "natural_key",
                 surrogate_key: str = "surrogate_key") -> DataFrame:
    """Add a surrogate key for every role: ``natural column -> (dimension, name of the new key)``.

    Several roles may share a dimension. All facts stay; a value without a member gives a NULL
    key, which ``missing_keys`` counts while the facts are written.
    """
    for column, (members, key) in roles.items():
        found = members.select(F.col(natural_key).alias(f"__{key}"), F.col(surrogate_key).alias(key))
        facts = facts.join(found, F.col(column) == F.col(f"__{key}"), "left").drop(f"__{key}")
    return facts


def missing_keys(keys: Sequence[str], optional: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """For each key column the aggregate that counts its NULLs, except where its condition in
    ``optional`` allows one."""
    allowed = optional or {}
    return {k: F.count_if(F.col(k).isNull() & ~allowed.get(k, F.lit(False))) for k in keys}
