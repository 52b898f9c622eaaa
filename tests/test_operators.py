"""Edge cases of the generic operators and expressions."""

import datetime as dt
import decimal
import random

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.parse import normalize_uuid, parse_amount_lenient, parse_money
from quarry.functions.text import title_case
from quarry.operators import checks
from quarry.operators.cleaning import exact_median, impute_group_median
from quarry.operators.dimensional import calendar_dense, extend_dimension
from quarry.operators.keys import number_rows, running_sum
from quarry.plans.flights.kpis import kpi_target_status
from quarry.plans.retail import checks as rchecks
from quarry.plans.retail import marts


def test_parse_money_half_even(spark):
    df = spark.createDataFrame([("77,6",), ("2.665",), ("2.675",), ("",), ("abc",), ("-1",)], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    D = decimal.Decimal
    assert got == [D("77.60"), D("2.66"), D("2.68"), None, None, D("-1.00")]


def test_parse_amount_lenient(spark):
    df = spark.createDataFrame([("Q 373,33",), ("1,234.50",), ("Q373.33",), ("373.33",)], "t string")
    assert [r[0] for r in df.select(parse_amount_lenient("t")).collect()] == [373.33, None, 373.33, 373.33]


def test_title_case(spark):
    df = spark.createDataFrame([("o'neil ana-maría",), ("3rd street",)], "t string")
    assert [r[0] for r in df.select(title_case("t")).collect()] == ["O'Neil Ana-María", "3Rd Street"]


def test_uuid_forms(spark):
    # made-up identifiers for the test
    forms = ["{6899DEC7-9E92-4872-8DA6-71C69C48107B}", "urn:uuid:6899dec7-9e92-4872-8da6-71c69c48107b",
             "6899dec79e9248728da671c69c48107b", "not-a-uuid"]
    df = spark.createDataFrame([(f,) for f in forms], "t string")
    got = [r[0] for r in df.select(normalize_uuid("t")).collect()]
    assert got == ["6899dec7-9e92-4872-8da6-71c69c48107b"] * 3 + [None]


def test_group_median_then_global(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", None), ("A", None), ("B", 20.0), ("B", 30.0), ("C", None)],
                               "g string, v double")
    filled = [r.v for r in impute_group_median(df, "v", "g").where("g = 'C'").collect()]
    a_filled = [r.v for r in impute_group_median(df, "v", "g").where("g = 'A'").collect()]
    assert a_filled == [10.0, 10.0, 10.0]
    # the overall median is taken over the group-filled column: 10, 10, 10, 20, 30 -> 10
    assert filled == [10.0]


def test_exact_median_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)] + [
        (f"g{i % 7}", float(rnd.randint(0, 50))) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    want = pd.DataFrame(rows, columns=["g", "v"]).groupby("g")["v"].median().to_dict()
    assert got == want
    overall = exact_median(df, "v").first()["median"]
    assert overall == pd.DataFrame(rows, columns=["g", "v"])["v"].median()


def test_number_rows_and_running_sum(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("abc"), rnd.randint(1, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, g string, v int").repartition(5)
    numbered = number_rows(df, ["k"], "rn").collect()
    assert sorted((r.k, r.rn) for r in numbered) == [(i, i + 1) for i in range(2000)]
    summed = {(r.g, r.k): r.cum for r in running_sum(df, ["k"], "v", "cum", by=["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "g", "v"]).sort_values("k")
    pdf["cum"] = pdf.groupby("g")["v"].cumsum()
    assert summed == {(g, k): c for k, g, c in pdf[["k", "g", "cum"]].itertuples(index=False)}


def test_extend_dimension_keeps_existing(spark):
    existing = spark.createDataFrame([("QZ", 1), ("VX", 7)], "natural_key string, surrogate_key bigint")
    batch = spark.createDataFrame([(" qz ",), ("MY",), ("LT",), ("my",)], "natural_key string")
    got = {r.natural_key: r.surrogate_key for r in extend_dimension(existing, batch).collect()}
    assert got["QZ"] == 1 and got["VX"] == 7
    assert {k for k in got if k not in ("QZ", "VX")} in ({"MY", "LT"}, {"my", "LT"})
    new_keys = [v for k, v in got.items() if k not in ("QZ", "VX")]
    assert len(set(new_keys)) == 2 and min(new_keys) > 7


def test_calendar_iso_weeks(spark):
    bounds = spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2024, 2, 29))], "low date, high date")
    cal = {r.date: r for r in calendar_dense(bounds).collect()}
    assert (cal[dt.date(2021, 1, 1)].iso_year, cal[dt.date(2021, 1, 1)].iso_week) == (2020, 53)
    assert (cal[dt.date(2024, 2, 29)].iso_year, cal[dt.date(2024, 2, 29)].iso_week) == (2024, 9)
    assert len(cal) == (dt.date(2024, 2, 29) - dt.date(2021, 1, 1)).days + 1
    empty = spark.createDataFrame([(None, None)], "low date, high date")
    assert calendar_dense(empty).count() == 0


def test_inventory_expiry_flags(spark):
    stock = spark.createDataFrame(
        [(dt.date(2026, 1, 31), 1, 1001, "L1", None, None, None, dt.date(2026, 1, 31)),
         (dt.date(2026, 1, 31), 1, 1001, "L2", None, None, None, None),
         (dt.date(2026, 1, 31), 1, 1001, "L3", None, None, None, dt.date(2026, 1, 30))],
        "fecha_corte date, id_sucursal int, id_producto int, lote string, stock_disponible decimal(38,9), "
        "stock_minimo decimal(38,9), stock_maximo decimal(38,9), fecha_vencimiento date")
    branches = spark.createDataFrame([(1, "B")], "id_sucursal int, nombre string")
    products = spark.createDataFrame([(1001, "P")], "id_producto int, nombre string")
    got = {r.lote: (r.expired, r.days_to_expiry) for r in marts.inventory_snapshot(stock, branches, products).collect()}
    assert got == {"L1": (False, 0), "L2": (None, None), "L3": (True, -1)}


def test_target_lights(spark):
    facts = spark.createDataFrame(
        [("AA", "ON_TIME")] * 8 + [("AA", "DELAYED")] * 2 + [("BB", "ON_TIME")] * 7 + [("BB", "CANCELLED")] * 3
        + [("CC", "ON_TIME")] * 2 + [("CC", "DIVERTED")], "airline_code string, status string")
    got = {r.airline_code: (r.light, r.colour, r.label) for r in kpi_target_status(facts).collect()}
    assert got["AA"] == ("VERDE", "#2E7D32", "80.00 % - VERDE")
    assert got["BB"] == ("AMARILLO", "#F9A825", "70.00 % - AMARILLO")
    assert got["CC"] == ("ROJO", "#C62828", "66.67 % - ROJO")


def test_multiset_diff_counts_duplicates(spark):
    src = spark.createDataFrame([(1, 2), (1, 2), (2, 5), (3, None)], "id int, q int")
    raw = spark.createDataFrame([(1, 2), (2, 6), (3, None)], "id int, q int")
    got = sorted((r.id, r.q, r.direction, r.surplus) for r in checks.multiset_diff(src, raw, ["id", "q"]).collect())
    assert got == [(1, 2, "left_only", 1), (2, 5, "left_only", 1), (2, 6, "right_only", 1)]


def test_keyed_diff_kinds(spark):
    a = spark.createDataFrame([(1, 2, "x"), (2, 3, None), (3, 1, "z")], "k int, q int, s string")
    b = spark.createDataFrame([(1, 2, "x"), (2, 4, None), (4, 1, "z")], "k int, q int, s string")
    got = {r.k: (r.kind, list(r.columns)) for r in checks.keyed_diff(a, b, "k", ["q", "s"]).collect()}
    assert got == {2: ("changed", ["q"]), 3: ("missing_in_right", []), 4: ("missing_in_left", [])}


def test_overlapping_promotions_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1, 200):
        start = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        rows.append((i, start, start + dt.timedelta(days=rnd.randint(0, 20)), rnd.randint(1, 4)))
    df = spark.createDataFrame(rows, "id_promocion bigint, fecha_inicio date, fecha_fin date, id_categoria int")
    got = {(r.id_categoria, r.id_a, r.id_b) for r in rchecks.overlapping_promotions(df).collect()}
    want = {(a[3], a[0], b[0]) for a in rows for b in rows
            if a[3] == b[3] and a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]}
    assert got == want


def test_check_constraints_null_passes(spark):
    df = spark.createDataFrame([(1, -1), (2, None), (3, 5)], "id int, price int")
    got = checks.check_constraints(df, "id", {"price_non_negative": F.col("price") >= 0}).collect()
    assert [(r.id, r.rule) for r in got] == [(1, "price_non_negative")]
