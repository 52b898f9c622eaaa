import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans.flights.catalog import RAW_COLUMNS
from quarry.plans.flights.star import FlightStar
from quarry.streaming.landing import load_landed_flights


def test_landing_files_load_once(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "flight_bookings.parquet")).select(*RAW_COLUMNS)
    work = tempfile.mkdtemp(prefix="landing-test-")
    landing, star_root, checkpoint = f"{work}/landing", f"{work}/star", f"{work}/checkpoint"
    first = raw.where(F.col("record_id").cast("int") % 2 == 0)
    second = raw.where(F.col("record_id").cast("int") % 2 == 1)
    first.coalesce(1).write.option("header", True).csv(f"{landing}/a")
    q = load_landed_flights(spark, f"{landing}/*", star_root, checkpoint)
    q.awaitTermination()
    loaded_first = FlightStar(spark, star_root).facts().count()
    second.coalesce(1).write.option("header", True).csv(f"{landing}/b")
    q = load_landed_flights(spark, f"{landing}/*", star_root, checkpoint)
    q.awaitTermination()
    star = FlightStar(spark, star_root)
    total = star.facts().count()
    assert 0 < loaded_first < total
    # a restarted stream sees no new files and adds nothing
    q = load_landed_flights(spark, f"{landing}/*", star_root, checkpoint)
    q.awaitTermination()
    assert FlightStar(spark, star_root).facts().count() == total
    assert star.facts().select("record_id").distinct().count() == total
