"""Row rules, the audited star load and its rerun safety."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans.flights import profiling, reports, star, validation
from quarry.plans.flights.expectations import flight_expectations
from quarry.plans.flights.catalog import RAW_COLUMNS
from quarry.sources.csv import HeaderMismatch

# A made-up, valid booking; each planted row below breaks one rule.
GOOD = {
    "record_id": "1", "airline_code": "QZ", "airline_name": "Quetzal Air", "flight_number": "QZ100",
    "origin_airport": "GUA", "destination_airport": "SAL", "departure_datetime": "25/03/2024 10:00",
    "arrival_datetime": "25/03/2024 12:05", "duration_min": "120", "status": "ON_TIME", "delay_min": "0",
    "aircraft_type": "A320", "cabin_class": "ECONOMY", "seat": "12A",
    "passenger_id": "6899dec7-9e92-4872-8da6-71c69c48107b", "passenger_gender": "F", "passenger_age": "30",
    "passenger_nationality": "GT", "booking_datetime": "03-01-2024 09:00 AM", "sales_channel": "",
    "payment_method": "CASH", "ticket_price": "100,50", "currency": "USD", "ticket_price_usd_est": "100.50",
    "bags_total": "1", "bags_checked": "1",
}

PLANTED = {
    "record_id": {"record_id": "0"},
    "airline": {"airline_code": "ZZ"},
    "airports": {"destination_airport": "GUA"},
    "status_timeline": {"arrival_datetime": "25/03/2024 12:26"},
    "duration_delay": {"delay_min": "-1"},
    "passenger": {"passenger_gender": "Z"},
    "payment_price": {"ticket_price": "-1"},
    "bags": {"bags_checked": "2"},
}


def _rows(spark, overrides):
    rows = []
    for i, change in enumerate(overrides, start=1):
        row = dict(GOOD, record_id=str(i + 100))
        row.update(change)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_each_planted_row_fails_its_own_rule(spark):
    names = list(PLANTED)
    df = _rows(spark, [{}] + [PLANTED[n] for n in names])
    got = {r.record_id: (list(r.failed_rules), r.accepted) for r in validation.row_validation(df).collect()}
    assert got["101"] == ([], True)
    for i, name in enumerate(names, start=2):
        rid = PLANTED[name].get("record_id", str(i + 100))
        assert got[rid] == ([name], False), (name, got[rid])


def test_repeated_ids_are_quarantined(spark):
    df = _rows(spark, [{"record_id": "7"}, {"record_id": "7"}, {"record_id": "8"}])
    got = sorted((r.record_id, list(r.failed_rules)) for r in validation.row_validation(df).collect())
    assert got == [("7", ["repeated_id"]), ("7", ["repeated_id"]), ("8", [])]


def test_cancelled_rows_need_blank_duration(spark):
    df = _rows(spark, [
        {"status": "cancelled", "arrival_datetime": "", "duration_min": "", "delay_min": "",
         "departure_datetime": "02/03/2024 10:00", "booking_datetime": "02-10-2024 10:00 AM"},
        {"status": "CANCELLED", "arrival_datetime": "", "duration_min": "90", "delay_min": "",
         "departure_datetime": "02/03/2024 10:00", "booking_datetime": "02-10-2024 10:00 AM"},
    ])
    got = [list(r.failed_rules) for r in validation.row_validation(df).orderBy("record_id").collect()]
    assert got == [[], ["duration_delay"]]


def test_star_load_rerun_and_failures(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "flight_bookings.parquet")).select(*RAW_COLUMNS)
    fs = star.FlightStar(spark, tempfile.mkdtemp(prefix="star-test-"))
    first = fs.load(raw).first()
    assert first.status == "SUCCEEDED" and first.facts_skipped == 0
    assert first.rows_read == raw.count() == first.rows_accepted + first.rows_quarantined
    assert first.facts_inserted == first.rows_accepted
    facts_before = fs.facts().count()
    second = fs.load(raw).first()
    assert (second.facts_inserted, second.facts_skipped) == (0, first.rows_accepted)
    assert fs.facts().count() == facts_before
    with pytest.raises(HeaderMismatch):
        fs.load(raw.select(*reversed(RAW_COLUMNS)))
    assert fs.facts().count() == facts_before
    audit = fs.audit()
    assert audit.where(F.col("event") == "FAILED").count() == 1
    members = fs.dimensions()
    assert members.groupBy("dimension", "surrogate_key").count().where("count > 1").count() == 0
    assert members.where("dimension = 'channel' and natural_key = 'DESCONOCIDO'").count() == 1
    assert star.constraint_violations(fs.flights()).count() == 0


def _star(spark):
    return star.FlightStar(spark, tempfile.mkdtemp(prefix="star-test-"))


def test_facts_hold_the_keys_of_ten_dimensions(spark):
    cancelled = {"status": "cancelled", "arrival_datetime": "", "duration_min": "", "delay_min": "", "seat": ""}
    raw = _rows(spark, [{}, {"aircraft_type": " a320 ", "sales_channel": "web"}, {"aircraft_type": "", "origin_airport": "SAL", "destination_airport": "GUA"}, cancelled])
    fs = _star(spark).load_or_fail(raw)
    first, web, back, off = fs.facts().orderBy("record_id").collect()
    assert (first.departure_date_key, first.arrival_date_key, first.booking_date_key) == (20240325, 20240325, 20240301)
    assert first.aircraft_key == web.aircraft_key != back.aircraft_key and first.channel_key != web.channel_key
    assert (first.origin_airport_key, first.destination_airport_key) == (back.destination_airport_key, back.origin_airport_key)
    assert off.arrival_date_key is None and off.duration_min is None and off.seat is None and str(off.ticket_price) == "100.50"
    assert all(r[k] is not None for r in (first, web, back, off) for k in star.FACT_COLUMNS if k.endswith("_key") and k != "arrival_date_key")
    members = {(r.dimension, r.surrogate_key) for r in fs.dimensions().collect()}
    assert all((d, r[key]) in members for r in (first, web, back, off) for d, key in star.MEMBER_KEYS.values())
    assert {r.date_key for r in fs.calendar().collect()} == {20240325, 20240301}


def test_a_missing_member_publishes_nothing(spark, monkeypatch):
    fs = _star(spark).load_or_fail(_rows(spark, [{}]))
    monkeypatch.setattr(star, "STAR_DIMENSIONS", {k: v for k, v in star.STAR_DIMENSIONS.items() if k != "cabin"})
    more = _rows(spark, [{}, {"cabin_class": "FIRST", "airline_code": "VX", "airline_name": "Volcan Airways", "flight_number": "VX1"}])
    with pytest.raises(star.LoadFailed, match="cabin_key"):
        fs.load_or_fail(more)
    assert fs.facts().count() == 1 and fs.dimension("airline").count() == 1
    monkeypatch.undo()
    assert fs.load_or_fail(more).facts().count() == 2 and fs.dimension("cabin").count() == 2


def test_passengers_keep_their_first_attributes(spark):
    other = "11111111-2222-3333-4444-555555555555"
    raw = _rows(spark, [{"record_id": "20", "passenger_age": "44"}, {"record_id": "9", "passenger_age": "", "passenger_gender": "femenino"},
                        {"record_id": "30", "passenger_nationality": "mx", "passenger_id": f"URN:UUID:{GOOD['passenger_id'].upper()}"},
                        {"record_id": "31", "passenger_id": other}, {"record_id": "32", "passenger_id": other, "passenger_age": ""}])
    fs = _star(spark).load_or_fail(raw)
    got = {r.passenger_id: tuple(r)[2:] for r in fs.passengers().collect()}
    assert got == {GOOD["passenger_id"]: ("F", None, "GT", ["age", "nationality"]), other: ("F", 30, "GT", [])}
    before = {tuple(r)[:5] for r in fs.passengers().collect()}
    fs.load_or_fail(_rows(spark, [{"record_id": "1", "passenger_age": "70"}, {"record_id": "2", "passenger_id": "a" * 32}]))
    after = {tuple(r)[:5] for r in fs.passengers().collect()}
    assert before < after and len(after) == 3


def test_reports_read_the_star(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "flight_bookings.parquet"))
    flights, direct = _star(spark).load_or_fail(raw).flights(), validation.accepted_flights(raw)
    for report in (reports.airline_punctuality, reports.top_routes, reports.channel_share, reports.currency_amounts):
        assert sorted(map(str, report(flights).collect())) == sorted(map(str, report(direct).collect()))


def test_timeline_bounds_use_every_unambiguous_value(spark):
    def one(changes):
        return tuple(profiling.timeline_bounds(_rows(spark, changes)).first())

    residual_only = {"booking_datetime": "03/04/2024 09:00"}  # the booking has two readings
    lead_only = {"arrival_datetime": "", "booking_datetime": "03-24-2024 10:00 AM"}
    late = {"booking_datetime": "03-26-2024 10:00 AM", "duration_min": ""}
    assert one([residual_only, lead_only, late]) == (2, 5.0, 5.0, 1.0, 1.0)
    assert one([dict(lead_only, status="cancelled"), dict(residual_only, status="cancelled")]) == (1, None, None, 1.0, 1.0)
    assert one([late]) == (0, None, None, None, None)


def test_naive_readings_run_backwards(spark):
    rows = [{}, {"departure_datetime": "06/05/2024 10:00", "arrival_datetime": "05/06/2024 12:05", "booking_datetime": "04/06/2024 10:00"},
            {"arrival_datetime": "03/25/2024 12:05"}, {"arrival_datetime": "junk"}]
    seen = profiling.timeline_resolution(_rows(spark, rows)).agg(*[m.alias(k) for k, m in profiling.resolution_measures().items()]).first()
    assert (seen.rows_in, seen.resolved, seen.single + seen.several, seen.naive_arrival_early, seen.naive_booking_late) == (4, 3, 3, 0, 1)
    none = profiling.timeline_resolution(_rows(spark, [{}]).limit(0)).agg(*[m.alias(k) for k, m in profiling.resolution_measures().items()])
    assert tuple(none.first()) == (0,) * 7


def test_expectations_pass_or_fail_with_their_value(spark):
    def check(rows):
        got = flight_expectations(validation.typed_rows(validation.validate(rows))).collect()
        assert len(got) == 20
        return {r.expectation: (r.actual, r.passed) for r in got}

    got = check(_rows(spark, [{}, {"seat": "", "passenger_gender": "M"}, {"record_id": "0"}, {"passenger_age": "", "sales_channel": "WEB"}]))
    assert got["accepted"] == (0.75, False) and got["airlines"] == (1.0, False) and got["seat"] == (1.0, False)
    assert got["no_age"] == (pytest.approx(1 / 3), False) and got["min_residual"] == (5.0, True) and got["delay"] == (0.0, True)
    none = check(_rows(spark, [{}]).limit(0))
    assert none["M"] == none["max_lead"] == none["accepted"] == (None, False) and none["arrival"] == (0.0, True)
