"""Retail loads: all-or-nothing publishing, rejection of repeated CSV keys, rerun identity."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.jobs import retail
from quarry.operators.checks import check_calendar_coverage
from quarry.plans.retail import checks as rchecks
from quarry.plans.retail import elt
from quarry.plans.retail.catalog import SOURCE_KEYS
from quarry.session import cut_lineage
from quarry.sources.sinks import LoadRejected, latest_load_id, read_published


def _sources(spark, d):
    return {n: spark.read.parquet(os.path.join(d, f"{n}.parquet")) for n in SOURCE_KEYS}


def test_raw_load_lineage_and_rejection(spark, sf_small, data_root):
    root = tempfile.mkdtemp(prefix="raw-test-")
    sources = _sources(spark, sf_small)
    counts = {r.table_name: r.rows_loaded for r in elt.raw_load(spark, sources, root).collect()}
    assert counts == {n: df.count() for n, df in sources.items()}
    first = latest_load_id(spark, root)
    stock = read_published(spark, root, "stock_snapshots")
    rn = stock.agg(F.min("_etl_row_number"), F.max("_etl_row_number"), F.count(F.lit(1))).first()
    assert (rn[0], rn[1]) == (2, rn[2] + 1)
    assert stock.select("_etl_load_id").distinct().count() == 1
    # the odd tables repeat natural keys of CSV sources: the load is refused, the first stays
    with pytest.raises(LoadRejected):
        elt.raw_load(spark, _sources(spark, os.path.join(data_root, "odd")), root)
    assert latest_load_id(spark, root) == first


def test_elt_rerun_gives_same_business_rows(spark, sf_small):
    sources = _sources(spark, sf_small)
    a = elt.retail_elt(spark, sources, tempfile.mkdtemp(prefix="elt-a-"))
    b = elt.retail_elt(spark, sources, tempfile.mkdtemp(prefix="elt-b-"))
    fa = rchecks.table_fingerprints({"fact": a}).first()
    fb = rchecks.table_fingerprints({"fact": b}).first()
    assert fa.rows == sources["order_lines"].count()
    assert (fa.rows, fa.fingerprint) == (fb.rows, fb.fingerprint)


def test_monthly_reconcile_detects_planted_errors(spark, sf_small):
    from quarry.plans.retail import marts
    lines, sales, products = (spark.read.parquet(os.path.join(sf_small, f"{n}.parquet"))
                              for n in ("order_lines", "retail_orders", "retail_products"))
    summary = marts.monthly_branch_sales(marts.sales_line_enrichment(lines, sales, products))
    first = summary.orderBy("month_start", "id_sucursal").first()
    broken = (summary.where(~((F.col("month_start") == first.month_start) & (F.col("id_sucursal") == first.id_sucursal)))
              .unionByName(summary.limit(1).withColumn("lines", F.col("lines") + 1)
                           .withColumn("month_start", F.date_add("month_start", 3))))
    issues = {r.issue for r in rchecks.monthly_summary_reconcile(broken, summary).collect()}
    assert {"missing", "extra", "not_month_start"} <= issues


def test_failed_runs_keep_their_reports(spark, sf_small):
    sources = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in SOURCE_KEYS}
    root = tempfile.mkdtemp(prefix="retail-test-")
    returns = sources["product_returns"]
    lost = returns.limit(1).withColumn("id_venta", F.lit("999999999")).withColumn("id_devolucion", F.lit("888888888"))
    broken = {**sources, "product_returns": returns.select("*").unionByName(lost)}
    repeated = {**sources, "promotions": sources["promotions"].unionByName(sources["promotions"].limit(1))}
    for changed, tested, error in ((broken, "id_venta", elt.DataTestFailed), (repeated, "id_promocion", LoadRejected)):
        stored = {name: cut_lineage(df) for name, df in changed.items()}
        with pytest.raises(error):
            elt.retail_elt(spark, stored, f"{root}/{tested}")
        report = spark.read.parquet(f"{root}/{tested}/source_tests")
        failed = report.where("offending_rows > 0 and test in ('reference', 'unique')").collect()
        assert report.count() == 45 and [(r.tested, r.offending_rows) for r in failed] == [(tested, 1)]


def test_calendar_that_starts_late_or_lacks_a_month(spark):
    days = spark.sql("select explode(sequence(date'2026-01-01', date'2026-04-30')) as date")
    sources = {"a": days.limit(40), "b": days.where("month(date) = 3"), "none": days.limit(0)}
    got = {r.source: tuple(r)[1:] for r in check_calendar_coverage(days.where("date > '2026-01-01' and month(date) != 3"), sources).collect()}
    assert got == {"a": (dt.date(2026, 1, 1), dt.date(2026, 2, 9), 40, 1), "b": (dt.date(2026, 3, 1), dt.date(2026, 3, 31), 31, 31), "none": (None, None, 0, 0)}


def test_fingerprints_of_fourteen_tables(spark, sf_small):
    got = retail.retail_table_fingerprint(spark, sf_small).collect()
    assert len({r.table_name for r in got}) == 14 and all(r.rows > 0 for r in got)
    assert got == retail.retail_table_fingerprint(spark, sf_small).collect()
