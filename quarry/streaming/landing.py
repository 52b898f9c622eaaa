"""Load raw flight files as they land, one audited star load per micro-batch.

Every pipeline of the batch workloads runs on demand; this module runs the same flight load
incrementally. New CSV files in a landing folder are picked up by a file stream, and each
micro-batch goes through ``FlightStar.load``: staging, validation, quarantine, dimension
members and the idempotent fact append. The stream's checkpoint records which files were
processed, and the fact append skips record ids already loaded, so a restarted stream
neither loses nor repeats facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.plans.flights.catalog import RAW_COLUMNS
from quarry.plans.flights.star import FlightStar

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])


def landing_stream(spark: SparkSession, landing: str, max_files_per_batch: int = 100) -> DataFrame:
    """Raw flight rows of the CSV files arriving in ``landing`` (all text, blanks as '')."""
    stream = (spark.readStream.schema(RAW_SCHEMA).option("header", True).option("multiLine", True)
              .option("escape", '"').option("maxFilesPerTrigger", max_files_per_batch).csv(landing))
    return stream.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])


def load_landed_flights(spark: SparkSession, landing: str, star_root: str, checkpoint: str,
                        once: bool = True):
    """Start the incremental load. With ``once`` it processes the files present and stops
    (``availableNow``); otherwise it keeps watching the folder. Returns the query handle."""
    star = FlightStar(spark, star_root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            star.load(batch)

    writer = landing_stream(spark, landing).writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
