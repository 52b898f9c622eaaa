"""Raw text CSV readers with an exact header check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class HeaderMismatch(ValueError):
    """The file's header differs from the expected names or order."""


class EmptyInput(ValueError):
    """The file has a header but no data rows."""


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of the first line of the file(s), byte-order mark removed."""
    names = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    return [n.lstrip("﻿") for n in names]


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str], allow_empty: bool = False) -> DataFrame:
    """All fields as strings, untrimmed, empty fields as ``''``.

    Fails when the path is missing, when the header differs from ``columns`` in any name or
    position (compared exactly), or, unless ``allow_empty``, when there are no data rows.
    """
    header = read_header(spark, path)
    if header != list(columns):
        raise HeaderMismatch(f"expected {list(columns)}, found {header}")
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
          .option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST").csv(path))
    df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    if not allow_empty and df.limit(1).count() == 0:
        raise EmptyInput(f"{path} has no data rows")
    return df


class RepeatedKey(ValueError):
    """A natural key occurs on more than one row of a keyed file."""


def read_keyed_csv(spark: SparkSession, path: str, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """As ``read_text_csv``, but a file with no data rows is accepted and a repeated natural
    key (compared as untrimmed text) is refused.

    Bad quoting and a wrong field count already fail the read (``FAILFAST``); quoted line
    breaks stay inside their field. The key test is one partially aggregated count per key.
    """
    df = read_text_csv(spark, path, columns, allow_empty=True)
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    if repeated.limit(1).count() > 0:
        raise RepeatedKey(f"{path}: natural key ({', '.join(key)}) repeats")
    return df


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header-named columns with types inferred from the values; empty fields are NULL.

    Inference reads the data once more before the job; fixed-layout loads use
    ``read_text_csv`` with an explicit schema instead.
    """
    return spark.read.option("header", True).option("inferSchema", True).option("multiLine", True).csv(path)
