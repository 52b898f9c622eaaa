"""Writers: published multi-table loads, staging appends, clustered layouts and CSV exports.

Parquet has no multi-table commit. A load therefore writes every table under a new load id,
checks the written counts against the counts observed while writing, and only then appends
one row to the load log. Readers take the latest logged load, so a failed load is invisible
and the previous one stays in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.sources.lineage import new_load_id
from quarry.sources.tables import path_exists

LOG = "_load_log"
#: Rows that one task sorts for a clustered layout, about.
SORTED_ROWS = 500_000


class LoadRejected(RuntimeError):
    """A load that was refused before anything was published."""


def write_observed(df: DataFrame, path: str, measures: Mapping[str, Column], mode: str = "overwrite",
                   partition_by: list[str] | None = None) -> dict:
    """Write ``df`` and return aggregates over its rows taken during the same pass."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(obs, *[measure.alias(name) for name, measure in measures.items()]).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return obs.get


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return the row count observed during the same pass."""
    return int(write_observed(df, path, {"rows": F.count(F.lit(1))}, mode, partition_by)["rows"])


def write_load(spark: SparkSession, tables: dict[str, DataFrame], root: str, load_id: str) -> dict[str, int]:
    """Write every table under ``load_id`` without publishing; returns the checked counts."""
    counts = {}
    for name, df in tables.items():
        path = f"{root}/{name}/_load_id={load_id}"
        observed = write_counted(df, path)
        stored = spark.read.parquet(path).count()
        if stored != observed:
            raise LoadRejected(f"{name}: wrote {observed} rows but {stored} are stored")
        counts[name] = observed
    return counts


def commit_load(spark: SparkSession, root: str, load_id: str, counts: dict[str, int],
                loaded_at: dt.datetime) -> DataFrame:
    """Publish a written load by appending its rows to the load log."""
    log = spark.createDataFrame([(load_id, loaded_at, name, n) for name, n in counts.items()],
                                "load_id string, loaded_at timestamp_ntz, table_name string, rows_loaded bigint")
    log.write.mode("append").parquet(f"{root}/{LOG}")
    return spark.read.parquet(f"{root}/{LOG}").where(F.col("load_id") == load_id).select("table_name", "rows_loaded")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   load_id: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write all tables under one load id; publish only if every written count checks out.

    Returns one row per table: ``table_name`` and ``rows_loaded``.
    """
    load_id = load_id or new_load_id()
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts = write_load(spark, tables, root, load_id)
    return commit_load(spark, root, load_id, counts, loaded_at)


def latest_load_id(spark: SparkSession, root: str) -> str | None:
    if not path_exists(spark, f"{root}/{LOG}"):
        return None
    log = spark.read.parquet(f"{root}/{LOG}")
    row = log.agg(F.max_by("load_id", "loaded_at").alias("id")).first()
    return row["id"] if row else None


def read_published(spark: SparkSession, root: str, name: str, load_id: str | None = None) -> DataFrame:
    """The table ``name`` of the given or latest published load."""
    load_id = load_id or latest_load_id(spark, root)
    if load_id is None:
        raise FileNotFoundError(f"no published load under {root}")
    return spark.read.parquet(f"{root}/{name}/_load_id={load_id}")


def materialize(df: DataFrame, path: str, if_exists: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet (``overwrite``, ``ignore`` or ``error`` when it exists) and
    return the written table, which also cuts the lineage of long plans."""
    df.write.mode(if_exists).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_by: list[str]) -> None:
    """Write one folder per ``partition_col`` value with rows sorted by ``cluster_by`` inside
    each file, so Parquet min/max statistics let a filter on the cluster keys skip row groups.

    Rows are range-partitioned on (partition, cluster keys): every task writes a few
    contiguous day folders, and a day with many trips is spread over several tasks. The rows are
    counted first, so that larger tables get more tasks rather than larger ones.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), -(-df.count() // SORTED_ROWS))
    (df.repartitionByRange(n, partition_col, *cluster_by)
       .sortWithinPartitions(partition_col, *cluster_by)
       .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def read_clustered(spark: SparkSession, path: str, partition_col: str, start, end) -> DataFrame:
    """Read a clustered layout; the half-open range on the partition column is mandatory."""
    if start is None or end is None:
        raise ValueError(f"a range on {partition_col} is required to read {path}")
    return spark.read.parquet(path).where((F.col(partition_col) >= F.lit(start)) & (F.col(partition_col) < F.lit(end)))


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = True) -> None:
    """UTF-8 CSV export with a header, one part file per task.

    Quotes, commas, line breaks and outer white space come back as they were. The byte-order mark,
    which spreadsheets need to recognise UTF-8, is the first character of each file.
    """
    first, *rest = df.columns
    named = df.toDF(f"\ufeff{first}" if byte_order_mark else first, *rest)
    (named.write.mode("overwrite").option("header", True).option("lineSep", "\n").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def append_staging(df: DataFrame, path: str, run_id: int) -> int:
    """Append untouched raw rows tagged with ``run_id``; returns the appended count."""
    return write_counted(df.withColumn("run_id", F.lit(run_id).cast("bigint")), path, mode="append",
                         partition_by=["run_id"])
