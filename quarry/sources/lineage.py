"""Lineage columns and file fingerprints."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_load_id() -> str:
    return uuid.uuid4().hex


def stamp_table_lineage(df: DataFrame, load_id: str, loaded_at: dt.datetime, source_table: str,
                        extracted_at: dt.datetime) -> DataFrame:
    """Lineage of a copied operational table: one load id and time for the whole load."""
    return df.select("*", F.lit(load_id).alias("_etl_load_id"), F.lit(loaded_at).alias("_etl_loaded_at"),
                     F.lit(source_table).alias("_etl_source_table"), F.lit(extracted_at).alias("_etl_extracted_at"))


def stamp_file_lineage(df: DataFrame, load_id: str, loaded_at: dt.datetime, digests: DataFrame | None = None,
                       first_record: int = 2) -> DataFrame:
    """Lineage of rows read from files: file name, the file's SHA-256 and the record number.

    The record number is the row's position in its file counted from ``first_record`` (2, as
    line 1 of a text export is the header). It comes from the reader's per-file row index,
    so no global ordering is needed.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("__path"),
                     F.col("_metadata.file_name").alias("_etl_source_name"),
                     (F.col("_metadata.row_index") + F.lit(first_record)).cast("bigint").alias("_etl_row_number"))
    if digests is not None:
        meta = meta.join(F.broadcast(digests.select(F.col("path").alias("__path"),
                                                    F.col("sha256").alias("_etl_source_sha256"))), "__path", "left")
    else:
        meta = meta.withColumn("_etl_source_sha256", F.lit(None).cast("string"))
    return meta.select(*df.columns, F.lit(load_id).alias("_etl_load_id"), F.lit(loaded_at).alias("_etl_loaded_at"),
                       "_etl_source_name", "_etl_source_sha256", "_etl_row_number")


def file_fingerprint(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """SHA-256 of each file's bytes: ``path``, ``length``, ``sha256``.

    One file is one row, so a file must stay below the 2 GB binary limit.
    """
    return spark.read.format("binaryFile").load(paths).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("sha256"))
