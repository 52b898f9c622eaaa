import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.timeline import resolve_timeline, with_candidates

COLS = ["departure", "arrival", "booking", "duration", "delay", "status"]


def _resolve(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    out = resolve_timeline(df, "departure", "arrival", "booking", "duration", "delay",
                           cancelled=F.upper(F.trim("status")) == "CANCELLED", prefix="t_")
    return out.orderBy("departure").collect()


def test_edge_cases(spark):
    rows = [
        ("25/03/2024 10:00", "25/03/2024 12:05", "03-01-2024 09:00 AM", "120", "0", "ON_TIME"),
        ("03/04/2024 23:00", "03/05/2024 01:00", "02-20-2024 09:00 AM", "120", "0", "ON_TIME"),
        ("05/06/2024 10:00", "05/06/2024 12:00", "03/04/2024 10:00", "120", "0", "ON_TIME"),
        ("07/07/2024 10:00", "07/07/2024 12:00", "20/06/2024 10:00", "120", "0", "ON_TIME"),
        ("02/03/2024 10:00", "", "02-10-2024 10:00 AM", "", "", "CANCELLED"),
        ("26/03/2024 10:00", "26/03/2024 12:26", "03-01-2024 09:00 AM", "120", "0", "ON_TIME"),
    ]
    got = {r["departure"]: r for r in _resolve(spark, rows)}
    assert got["25/03/2024 10:00"]["t_departure"] == dt.datetime(2024, 3, 25, 10, 0)
    assert got["25/03/2024 10:00"]["t_candidate_count"] == 1
    assert got["03/04/2024 23:00"]["t_departure"] == dt.datetime(2024, 3, 4, 23, 0)
    assert got["03/04/2024 23:00"]["t_candidate_count"] == 1
    r = got["05/06/2024 10:00"]
    assert (r["t_departure"], r["t_booking"], r["t_candidate_count"]) == (
        dt.datetime(2024, 6, 5, 10, 0), dt.datetime(2024, 4, 3, 10, 0), 4)
    assert got["07/07/2024 10:00"]["t_candidate_count"] == 1
    r = got["02/03/2024 10:00"]
    assert r["t_departure"] == dt.datetime(2024, 3, 2, 10, 0) and r["t_arrival"] is None
    assert r["t_candidate_count"] == 1
    r = got["26/03/2024 10:00"]
    assert r["t_candidate_count"] == 0 and r["t_departure"] is None


def test_candidates(spark):
    df = spark.createDataFrame([("3/4/2024 9:05",), ("12-31-2024 12:30 PM",), ("31/02/2024 10:00",),
                                ("junk",), ("",), (None,), ("07/07/2024 10:00",)], ["t"])
    got = [len(r["c"]) for r in with_candidates(df, {"t": "c"}).collect()]
    assert got == [2, 1, 0, 0, 0, 0, 1]
