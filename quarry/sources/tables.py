"""Loading the Parquet tables a job runs over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores over all cores.

    Row-local work such as parsing and validation is CPU-bound; a small table stored as one
    file would otherwise run in a single task. Large inputs already have enough splits and
    pass through unchanged, so no shuffle is added where it is not needed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class SchemaMismatch(ValueError):
    """A table's columns differ from the declared layout."""


def schema_problems(df: DataFrame, expected: StructType, prefix: bool = True) -> list[str]:
    """Differences between ``df``'s schema and ``expected``, empty when they agree.

    With ``prefix`` the declared columns must lead the table in order, with the same type and
    nullability, and any further column must be nullable. Without it every declared column
    must merely be present with its type. Only the schema is read; no job runs.
    """
    actual = df.schema.fields
    problems = []
    if prefix:
        for i, want in enumerate(expected.fields):
            if i >= len(actual):
                problems.append(f"missing column {want.name} at position {i + 1}")
                continue
            got = actual[i]
            if got.name != want.name:
                problems.append(f"position {i + 1}: expected {want.name}, found {got.name}")
            elif got.dataType != want.dataType:
                problems.append(f"{want.name}: expected {want.dataType.simpleString()}, "
                                f"found {got.dataType.simpleString()}")
            elif got.nullable != want.nullable:
                problems.append(f"{want.name}: expected nullable={want.nullable}, found nullable={got.nullable}")
        for extra in actual[len(expected.fields):]:
            if not extra.nullable:
                problems.append(f"extra column {extra.name} must be nullable")
    else:
        by_name = {f.name: f for f in actual}
        for want in expected.fields:
            got = by_name.get(want.name)
            if got is None:
                problems.append(f"missing column {want.name}")
            elif got.dataType != want.dataType:
                problems.append(f"{want.name}: expected {want.dataType.simpleString()}, "
                                f"found {got.dataType.simpleString()}")
    return problems


def require_schema(df: DataFrame, expected: StructType, prefix: bool = True) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaMismatch`` listing every difference."""
    problems = schema_problems(df, expected, prefix)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df
