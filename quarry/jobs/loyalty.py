"""Loyalty-customer jobs over ``loyalty_members``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.loyalty import cleaning
from quarry.session import new_work_dir
from quarry.sources.sinks import materialize, write_csv
from quarry.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loyalty_members")


def _clean(spark, data_dir) -> DataFrame:
    return cleaning.clean_members(_raw(spark, data_dir))


def clean_and_export(spark, data_dir, out_dir: str) -> DataFrame:
    """Clean the export once, then write the clean table, both pivots and the report as CSV."""
    raw = _raw(spark, data_dir)
    clean = materialize(cleaning.clean_members(raw), f"{out_dir}/clean_parquet")
    write_csv(clean, f"{out_dir}/clean_csv")
    pivots = cleaning.loyalty_crosstab(raw, clean)
    write_csv(pivots.where("side = 'before'"), f"{out_dir}/pivot_before")
    write_csv(pivots.where("side = 'after'"), f"{out_dir}/pivot_after")
    write_csv(cleaning.cleaning_report(raw, clean), f"{out_dir}/cleaning_report")
    return clean


def loyalty_clean(spark, data_dir):
    return clean_and_export(spark, data_dir, new_work_dir(spark, "loyalty"))


def loyalty_cleaning_report(spark, data_dir):
    return cleaning.cleaning_report(_raw(spark, data_dir), _clean(spark, data_dir))


def loyalty_crosstab(spark, data_dir):
    return cleaning.loyalty_crosstab(_raw(spark, data_dir), _clean(spark, data_dir))


def city_mean_spend(spark, data_dir):
    return cleaning.city_mean_spend(_clean(spark, data_dir))


def loyalty_value_counts(spark, data_dir):
    return cleaning.value_counts(_clean(spark, data_dir), ["categoria", "genero"])
