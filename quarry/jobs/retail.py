"""Retail jobs over the retail source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.checks import check_calendar_coverage
from quarry.plans.retail import checks as rchecks
from quarry.plans.retail import elt, marts, planning, staging
from quarry.plans.retail.catalog import CSV_KEYS, DATE_COLUMNS, SOURCE_KEYS
from quarry.plans.retail.source_tests import source_tests
from quarry.session import new_work_dir
from quarry.sources.sinks import read_published
from quarry.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _sources(spark, data_dir) -> dict[str, DataFrame]:
    return {name: _t(spark, data_dir, name) for name in SOURCE_KEYS}


def _staged(spark, data_dir) -> dict[str, DataFrame]:
    return elt.stage(_sources(spark, data_dir))


def _enriched(spark, data_dir) -> DataFrame:
    return marts.sales_line_enrichment(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retail_orders"),
                                       _t(spark, data_dir, "retail_products"))


def _snapshot(spark, data_dir) -> DataFrame:
    return marts.inventory_snapshot(staging.staged_stock(_t(spark, data_dir, "stock_snapshots")),
                                    _t(spark, data_dir, "branches"), _t(spark, data_dir, "retail_products"))


def _returns(spark, data_dir) -> DataFrame:
    return marts.returns_enrichment(staging.staged_returns(_t(spark, data_dir, "product_returns")),
                                    _t(spark, data_dir, "retail_orders"), _t(spark, data_dir, "retail_products"))


def _fact(spark, data_dir) -> DataFrame:
    return marts.sales_line_fact(_t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retail_orders"))


def _calendar(spark, data_dir) -> DataFrame:
    return marts.sales_calendar(_t(spark, data_dir, "retail_orders"),
                                staging.staged_targets(_t(spark, data_dir, "sales_targets")))


def staged_stock(spark, data_dir):
    return staging.staged_stock(_t(spark, data_dir, "stock_snapshots"))


def staged_returns(spark, data_dir):
    return staging.staged_returns(_t(spark, data_dir, "product_returns"))


def staged_targets(spark, data_dir):
    return staging.staged_targets(_t(spark, data_dir, "sales_targets"))


def staged_promotions(spark, data_dir):
    return staging.staged_promotions(_t(spark, data_dir, "promotions"))


def sales_line_enrichment(spark, data_dir):
    return _enriched(spark, data_dir)


def returns_enrichment(spark, data_dir):
    return _returns(spark, data_dir)


def inventory_snapshot(spark, data_dir):
    return _snapshot(spark, data_dir)


def sales_calendar(spark, data_dir):
    return _calendar(spark, data_dir)


def monthly_branch_sales(spark, data_dir):
    return marts.monthly_branch_sales(_enriched(spark, data_dir))


def branch_sales(spark, data_dir):
    return marts.branch_sales(_enriched(spark, data_dir), _t(spark, data_dir, "branches"))


def product_quantities(spark, data_dir):
    return marts.product_quantities(_enriched(spark, data_dir), _t(spark, data_dir, "retail_products"))


def stock_by_cutoff(spark, data_dir):
    return marts.stock_by_cutoff(_snapshot(spark, data_dir))


def lot_listing(spark, data_dir):
    return marts.lot_listing(_snapshot(spark, data_dir))


def expiry_listing(spark, data_dir):
    return marts.expiry_listing(_snapshot(spark, data_dir))


def returns_listing(spark, data_dir):
    return marts.returns_listing(_returns(spark, data_dir))


def retail_key_checks(spark, data_dir):
    staged = {name: elt.stage(_sources(spark, data_dir))[name] for name in CSV_KEYS}
    return rchecks.key_checks(staged)


def orphan_references(spark, data_dir):
    t = lambda n: _t(spark, data_dir, n)
    return rchecks.orphan_references(t("order_lines"), t("retail_orders"), t("retail_products"), t("shoppers"),
                                     t("branches"), staging.staged_returns(t("product_returns")))


def join_fanout_check(spark, data_dir):
    t = lambda n: _t(spark, data_dir, n)
    return rchecks.join_fanout_check(_fact(spark, data_dir), t("shoppers"), t("retail_products"), t("branches"))


def dimension_coverage(spark, data_dir):
    t = lambda n: _t(spark, data_dir, n)
    return rchecks.dimension_coverage(_fact(spark, data_dir), t("shoppers"), t("retail_products"), t("branches"),
                                      _calendar(spark, data_dir))


def sales_totals_reconcile(spark, data_dir):
    return rchecks.sales_totals_reconcile(_t(spark, data_dir, "order_lines"), _fact(spark, data_dir))


def source_fact_keyed_diff(spark, data_dir):
    return rchecks.source_fact_keyed_diff(_t(spark, data_dir, "order_lines"), _fact(spark, data_dir))


def monthly_summary_reconcile(spark, data_dir):
    """Store the monthly summary, then compare the stored table with a fresh recomputation."""
    from quarry.sources.sinks import materialize
    summary = marts.monthly_branch_sales(_enriched(spark, data_dir))
    stored = materialize(summary, new_work_dir(spark, "monthly-branch-sales"))
    return rchecks.monthly_summary_reconcile(stored, marts.monthly_branch_sales(_enriched(spark, data_dir)))


def customers_without_sales(spark, data_dir):
    return rchecks.customers_without_sales(_t(spark, data_dir, "shoppers"), _t(spark, data_dir, "retail_orders"))


def retail_table_fingerprint(spark, data_dir):
    """Count and content hash of the five marts and the nine raw copies."""
    sources = _sources(spark, data_dir)
    return rchecks.table_fingerprints({
        "fct_sales_line": _fact(spark, data_dir),
        "dim_customer": marts.customer_dim(sources["shoppers"]),
        "dim_product": marts.product_dim(sources["retail_products"]),
        "dim_branch": marts.branch_dim(sources["branches"]),
        "dim_date": _calendar(spark, data_dir),
        **sources,
    })


def retail_test_report(spark, data_dir):
    """Offending rows of every test of the sources, passed or failed."""
    sources = _sources(spark, data_dir)
    return source_tests(sources, elt.stage(sources))


def branch_target_attainment(spark, data_dir):
    return planning.branch_target_attainment(staged_targets(spark, data_dir), monthly_branch_sales(spark, data_dir),
                                             _t(spark, data_dir, "branches"))


def stock_cover(spark, data_dir):
    return planning.stock_cover(staged_stock(spark, data_dir), _t(spark, data_dir, "order_lines"), _t(spark, data_dir, "retail_orders"))


def product_affinity(spark, data_dir):
    return planning.product_affinity(_t(spark, data_dir, "order_lines"))


def calendar_coverage(spark, data_dir):
    """Whether the sales calendar holds the dates of every retail source."""
    staged, calendar = _staged(spark, data_dir), _calendar(spark, data_dir)
    dated = {f"{table}.{column}": staged[table].select(column) for table, column in DATE_COLUMNS}
    return check_calendar_coverage(calendar, {**dated, "sales_calendar.date": calendar.select("date")})


def raw_source_multiset_diff(spark, data_dir):
    """Load the raw copies, then compare each source table with its raw copy."""
    names = ["branches", "retail_products", "shoppers", "retail_orders", "order_lines", "stock_snapshots",
             "product_returns"]
    sources = _sources(spark, data_dir)
    root = new_work_dir(spark, "retail-raw")
    elt.raw_load(spark, sources, root)
    pairs = {}
    for name in names:
        raw = read_published(spark, root, name)
        src = sources[name]
        if name in CSV_KEYS:
            src, raw = staging.cast_staging(src, name), staging.cast_staging(raw, name)
        pairs[name] = (src, raw)
    return rchecks.raw_source_multiset_diff(pairs)


def calendar_gaps(spark, data_dir):
    return rchecks.calendar_gaps(_calendar(spark, data_dir))


def retail_elt_run(spark, data_dir):
    return elt.retail_elt(spark, _sources(spark, data_dir), new_work_dir(spark, "retail-elt"))


def retail_raw_load(spark, data_dir):
    return elt.raw_load(spark, _sources(spark, data_dir), new_work_dir(spark, "retail-raw"))


def retail_table_counts(spark, data_dir):
    return rchecks.table_counts(_sources(spark, data_dir))


def overlapping_promotions(spark, data_dir):
    return rchecks.overlapping_promotions(staging.staged_promotions(_t(spark, data_dir, "promotions")))


def stock_anomalies(spark, data_dir):
    return rchecks.stock_anomalies(_snapshot(spark, data_dir))


def subtotal_rounding_audit(spark, data_dir):
    return rchecks.subtotal_rounding_audit(_t(spark, data_dir, "order_lines"))


def target_period_check(spark, data_dir):
    return rchecks.target_period_check(_t(spark, data_dir, "sales_targets"))
