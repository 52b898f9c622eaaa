"""Each job that has reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

import os

import pytest

from quarry.jobs import flights, loyalty, retail, taxi
from quarry.reference_sql import all_reference_sql
from tests.oracle import assert_same_rows, duckdb_result

JOB_MODULES = [flights, retail, taxi, loyalty]
ORDERED = {"lot_listing", "returns_listing"}


def _job(name):
    for mod in JOB_MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


CASES = sorted(n for n in all_reference_sql() if _job(n) is not None)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf_mid, name):
    sql = all_reference_sql()[name]
    expected = duckdb_result(sf_mid, sql)
    assert_same_rows(_job(name)(spark, sf_mid), expected, ordered=name in ORDERED)
