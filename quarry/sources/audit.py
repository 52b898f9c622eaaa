"""Append-only run audit: one event row per run start, success or failure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import path_exists

AUDIT_SCHEMA = ("run_id bigint, event string, at timestamp_ntz, extracted bigint, transformed bigint, "
                "loaded bigint, rejected bigint, phase string, error_type string, error_detail string")
DETAIL_LIMIT = 1900


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], AUDIT_SCHEMA)


def next_run_id(spark: SparkSession, path: str) -> int:
    row = read_audit(spark, path).agg(F.max("run_id")).first()
    return int(row[0] or 0) + 1


def log_event(spark: SparkSession, path: str, run_id: int, event: str, counters: dict | None = None,
              phase: str | None = None, error: BaseException | None = None) -> None:
    c = counters or {}
    detail = None if error is None else str(error)[:DETAIL_LIMIT]
    row = (run_id, event, _now(), c.get("extracted"), c.get("transformed"), c.get("loaded"), c.get("rejected"),
           phase, None if error is None else type(error).__name__, detail)
    spark.createDataFrame([row], AUDIT_SCHEMA).write.mode("append").parquet(path)


def committed_runs(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("event") == "SUCCEEDED").select("run_id").distinct()


def audit_summary(audit: DataFrame) -> DataFrame:
    """Latest successful run with its counters, and the number of logged failures."""
    ok = audit.where(F.col("event") == "SUCCEEDED")
    latest = ok.agg(F.max_by(F.struct("run_id", "extracted", "loaded", "rejected"), "run_id").alias("r"))
    errors = audit.where(F.col("event") == "FAILED").select(F.count(F.lit(1))).scalar()
    return latest.select(F.col("r.run_id").alias("latest_run_id"), F.col("r.extracted").alias("extracted"),
                         F.col("r.loaded").alias("loaded"), F.col("r.rejected").alias("rejected"),
                         errors.alias("errors"))
