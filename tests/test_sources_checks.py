"""Keyed CSV reading, schema checks, strict value maps and row-level checks on small
made-up rows (NULLs, padded text, repeated keys)."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.functions.text import map_values_strict
from quarry.operators.checks import check_derived, check_enrichment, check_expected_counts
from quarry.sources.csv import RepeatedKey, read_inferred_csv, read_keyed_csv
from quarry.sources.tables import SchemaMismatch, require_schema, schema_problems


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_keyed_csv_keeps_text_and_refuses_repeated_keys(spark):
    ok = _write('code,name\nA1," padded "\nA1 ,"line\nbreak"\n')
    rows = read_keyed_csv(spark, ok, ["code", "name"], ["code"]).collect()
    assert sorted((r.code, r.name) for r in rows) == [("A1", " padded "), ("A1 ", "line\nbreak")]
    empty = _write("code,name\n")
    assert read_keyed_csv(spark, empty, ["code", "name"], ["code"]).count() == 0
    repeated = _write("code,name\nA1,x\nA1,y\n")
    with pytest.raises(RepeatedKey):
        read_keyed_csv(spark, repeated, ["code", "name"], ["code"])


def test_inferred_csv_types_and_nulls(spark):
    path = _write("n,label\n1,a\n,b\n3,\n")
    df = read_inferred_csv(spark, path)
    assert df.schema["n"].dataType == IntegerType()
    assert sorted((r.n is None, r.label is None) for r in df.collect()) == [(False, False), (False, True),
                                                                          (True, False)]


def test_schema_problems_prefix_and_named(spark):
    df = spark.createDataFrame([(1, "a", None)], "id int, name string, extra string")
    want = StructType([StructField("id", IntegerType(), True), StructField("name", StringType(), True)])
    assert schema_problems(df, want) == []
    assert require_schema(df, want) is df
    wrong_order = StructType([StructField("name", StringType(), True), StructField("id", IntegerType(), True)])
    assert len(schema_problems(df, wrong_order)) == 2
    assert schema_problems(df, wrong_order, prefix=False) == []
    with pytest.raises(SchemaMismatch):
        require_schema(df.select("id"), want)


def test_map_values_strict(spark):
    mapping = {"m": "M", "masculino": "M", "f": "F"}
    ok = spark.createDataFrame([(" M ",), ("Masculino",), (None,), ("f",)], "g string")
    assert [r.v for r in ok.select(map_values_strict("g", mapping).alias("v")).collect()] == ["M", "M", None, "F"]
    bad = spark.createDataFrame([("q",)], "g string")
    with pytest.raises(PySparkException):
        bad.select(map_values_strict("g", mapping)).collect()


def test_expected_counts(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 5)], "table_name string, rows int")
    got = {r.table_name: (r.expected, r.actual) for r in check_expected_counts(counts, {"a": 3, "b": 4, "c": 1}).collect()}
    assert got == {"b": (4, 5), "c": (1, None)}


def test_enrichment_one_parent_and_equal_attributes(spark):
    parent = spark.createDataFrame([(1, "x"), (2, None), (3, "z"), (3, "z")], "k int, attr string")
    fact = spark.createDataFrame([(10, 1, "x"), (11, 2, None), (12, 1, "y"), (13, 3, "z"), (14, 9, "q"), (15, None, None)],
                                 "id int, k int, attr string")
    got = {r.id: r.parents for r in check_enrichment(fact, parent, ["k"], ["attr"]).collect()}
    assert got == {12: 1, 13: 2, 14: 0, 15: 0}


def test_derived_columns(spark):
    df = spark.createDataFrame([(1, 2, 3), (2, 2, 5), (None, 1, None)], "a int, b int, s int")
    got = {(r.a, r.b): r.mismatched for r in check_derived(df, {"s": F.col("a") + F.col("b")}).collect()}
    assert got == {(2, 2): ["s"]}
