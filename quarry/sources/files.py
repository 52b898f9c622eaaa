"""Raw copies of CSV files, and the proof that a copy matches its files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.checks import multiset_diff
from quarry.session import cut_lineage
from quarry.sources.csv import HeaderMismatch, read_header
from quarry.sources.lineage import file_fingerprint
from quarry.sources.tables import path_exists

#: Number of a file's first record; the header is record 1.
FIRST_RECORD = 2


def numbered_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of all CSV files in a folder as text, with ``file`` and ``record`` (its number in
    the file). A missing folder has none; a damaged record is read as far as it goes."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, file string, record bigint")
    read = (spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("multiLine", True)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    # a file with quoted line breaks is never split, so its records get rising numbers in one task
    placed = cut_lineage(read.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
                                     F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at")), "records")
    firsts = placed.groupBy("file").agg(F.min("at").alias("first"))
    return placed.join(firsts, "file").select(*columns, "file", (F.col("at") - F.col("first") + FIRST_RECORD).alias("record"))


def _digests(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file string, sha256 string")
    return file_fingerprint(spark, f"{path}/*.csv").select(F.element_at(F.split("path", "/"), -1).alias("file"), "sha256")


def copy_files(spark: SparkSession, path: str, columns: Sequence[str], target: str) -> None:
    """Copy the CSV files of a folder to ``target``: their records, and the digest of each file.

    Refuses files whose header isn't ``columns``.
    """
    header = read_header(spark, path)
    if header != list(columns):
        raise HeaderMismatch(f"expected {list(columns)}, found {header}")
    _digests(spark, path).write.parquet(f"{target}/files")
    numbered_records(spark, path, columns).write.parquet(f"{target}/records")


def reconcile_files(spark: SparkSession, path: str, columns: Sequence[str], records: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the CSV files of a folder with a copy of them (``records`` and ``files``), in one row.

    ``file_records`` and ``raw_records`` count records; ``digest_matches`` says whether every file is
    there, unchanged, and no other; ``missing_numbers`` and ``repeated_numbers`` count record numbers
    that the copy lacks or holds more than once; ``differing_records`` those on one side only, as
    exact text. ``matches`` is true if nothing differs.
    """
    current = numbered_records(spark, path, columns)
    digests = _digests(spark, path).join(files.select("file", F.col("sha256").alias("stored")), "file", "full")
    changed = digests.agg(F.count_if(~F.col("sha256").eqNullSafe(F.col("stored")))).scalar()
    sizes = current.groupBy("file").agg(F.count("*").alias("n"))
    held = records.groupBy("file", "record").agg(F.count("*").alias("times")).join(sizes, "file", "left")
    expected = F.col("record").between(FIRST_RECORD, F.col("n") + FIRST_RECORD - 1)
    numbers = held.agg(F.count_if(expected).alias("known"), F.count_if(F.col("times") > 1).alias("repeated"))
    differing = multiset_diff(current.select(*columns), records.select(*columns), columns).agg(F.coalesce(F.sum("surplus"), F.lit(0))).scalar()
    row = numbers.select(
        current.agg(F.count("*")).scalar().alias("file_records"), records.agg(F.count("*")).scalar().alias("raw_records"),
        (changed == 0).alias("digest_matches"), "known", F.col("repeated").alias("repeated_numbers"), differing.alias("differing_records"))
    row = row.withColumn("missing_numbers", F.col("file_records") - F.col("known"))
    return row.select(
        "file_records", "raw_records", "digest_matches", "missing_numbers", "repeated_numbers", "differing_records",
        ((F.col("file_records") == F.col("raw_records")) & F.col("digest_matches")
         & (F.col("missing_numbers") + F.col("repeated_numbers") + F.col("differing_records") == 0)).alias("matches"))
