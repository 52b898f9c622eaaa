"""The retail run: raw copies with lineage, staging, intermediate models, marts, data tests,
reconciliation and an all-or-nothing publish of the marts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import checks
from quarry.plans.retail import checks as rchecks
from quarry.plans.retail import marts, staging
from quarry.plans.retail.catalog import CSV_KEYS, OPERATIONAL_KEYS
from quarry.plans.retail.source_tests import blocking_failures, source_tests
from quarry.sources.lineage import new_load_id, stamp_file_lineage, stamp_table_lineage
from quarry.sources.sinks import LoadRejected, commit_load, materialize, publish_tables, read_published, write_load


class DataTestFailed(RuntimeError):
    """A data test found offending rows; nothing was published."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def raw_tables(sources: dict[str, DataFrame], load_id: str, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Source rows untouched plus lineage. CSV-text tables carry file name and record number
    (from 2); operational tables carry their table name and extraction time."""
    out = {}
    for name, df in sources.items():
        if name in CSV_KEYS:
            out[name] = stamp_file_lineage(df, load_id, loaded_at)
        else:
            out[name] = stamp_table_lineage(df, load_id, loaded_at, name, loaded_at)
    return out


def reject_repeated_keys(sources: dict[str, DataFrame]) -> None:
    """Refuse the load if a CSV table repeats its natural key (compared as untrimmed text)."""
    for name, key in CSV_KEYS.items():
        if name in sources and checks.check_unique(sources[name], key).limit(1).count() > 0:
            raise LoadRejected(f"{name}: natural key ({', '.join(key)}) repeats")


def raw_load(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Load all sources into raw tables under one load id, all or nothing."""
    reject_repeated_keys(sources)
    load_id, loaded_at = new_load_id(), _now()
    return publish_tables(spark, raw_tables(sources, load_id, loaded_at), root, load_id, loaded_at)


def stage(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging models: explicit projections of operational tables, typed CSV tables."""
    staged = {name: raw[name].select(*[c for c in raw[name].columns if not c.startswith("_etl_")])
              for name in OPERATIONAL_KEYS}
    staged["stock_snapshots"] = staging.staged_stock(raw["stock_snapshots"])
    staged["product_returns"] = staging.staged_returns(raw["product_returns"])
    staged["sales_targets"] = staging.staged_targets(raw["sales_targets"])
    staged["promotions"] = staging.staged_promotions(raw["promotions"])
    return staged


def build_models(st: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Intermediate models and marts over the staging layer."""
    enriched = marts.sales_line_enrichment(st["order_lines"], st["retail_orders"], st["retail_products"])
    snapshot = marts.inventory_snapshot(st["stock_snapshots"], st["branches"], st["retail_products"])
    return {
        "int_sales_lines": enriched,
        "int_returns": marts.returns_enrichment(st["product_returns"], st["retail_orders"], st["retail_products"]),
        "int_inventory": snapshot,
        "int_monthly_branch_sales": marts.monthly_branch_sales(enriched),
        "fct_sales_line": marts.sales_line_fact(st["order_lines"], st["retail_orders"]),
        "dim_customer": marts.customer_dim(st["shoppers"]),
        "dim_product": marts.product_dim(st["retail_products"]),
        "dim_branch": marts.branch_dim(st["branches"]),
        "dim_date": marts.sales_calendar(st["retail_orders"], st["sales_targets"]),
    }


def data_tests(st: dict[str, DataFrame], m: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Named tests; each is a DataFrame of offending rows and passes when empty."""
    fact = m["fct_sales_line"]
    tests = {}
    for name, key in [("fct_sales_line", ["id_detalle"]), ("dim_customer", ["id_cliente"]),
                      ("dim_product", ["id_producto"]), ("dim_branch", ["id_sucursal"]), ("dim_date", ["date_key"]),
                      ("int_monthly_branch_sales", ["month_start", "id_sucursal"])]:
        tests[f"{name}_key_not_null"] = checks.check_not_null(m[name], key)
        tests[f"{name}_key_unique"] = checks.check_unique(m[name], key, skip_null_keys=False)
    tests["fact_customer_references"] = checks.check_references(fact, m["dim_customer"], "id_cliente")
    tests["fact_product_references"] = checks.check_references(fact, m["dim_product"], "id_producto")
    tests["fact_branch_references"] = checks.check_references(fact, m["dim_branch"], "id_sucursal")
    tests["fact_date_references"] = checks.check_references(fact, m["dim_date"], "fecha", "date", allow_null=True)
    tests["fact_totals_reconcile"] = rchecks.sales_totals_reconcile(st["order_lines"], fact).where(~F.col("equal"))
    tests["fact_source_keyed_diff"] = rchecks.source_fact_keyed_diff(st["order_lines"], fact)
    tests["monthly_summary_reconcile"] = rchecks.monthly_summary_reconcile(
        m["int_monthly_branch_sales"], marts.monthly_branch_sales(m["int_sales_lines"]))
    tests["customers_without_sales_agree"] = rchecks.members_without_facts_agree(
        st["shoppers"], m["dim_customer"], st["retail_orders"])
    tests["calendar_gaps"] = rchecks.calendar_gaps(m["dim_date"])
    return tests


def store_mismatches(tests: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Write every offending row of all tests as ``test, row`` (JSON) and return their counts."""
    rows = [df.select(F.lit(name).alias("test"), F.to_json(F.struct("*")).alias("row")) for name, df in tests.items()]
    stored = materialize(reduce(DataFrame.unionByName, rows), path)
    return {name: 0 for name in tests} | {r["test"]: r["count"] for r in stored.groupBy("test").count().collect()}


def retail_elt(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Full run; returns the published line fact.

    Raises before publishing when a CSV key repeats, a staged cast fails or a test finds offending
    rows. The tests of the sources are stored under ``source_tests`` and every mismatch between the
    layers under ``mismatches``, also when the run fails. Malformed target periods and returns
    without a reason are reported there but never stop it.
    """
    raw_root, mart_root = f"{root}/raw", f"{root}/marts"
    report = materialize(source_tests(sources, stage(sources)), f"{root}/source_tests")
    raw_load(spark, sources, raw_root)
    failed = blocking_failures(report)
    if failed:
        raise DataTestFailed(f"tests of the sources failed: {failed}")
    raw = {name: read_published(spark, raw_root, name) for name in sources}
    st = stage(raw)
    load_id, loaded_at = new_load_id(), _now()
    models = build_models(st)
    counts = write_load(spark, models, mart_root, load_id)
    written = {name: spark.read.parquet(f"{mart_root}/{name}/_load_id={load_id}") for name in models}
    failed = sorted(name for name, n in store_mismatches(data_tests(st, written), f"{root}/mismatches").items() if n)
    if failed:
        raise DataTestFailed(f"data tests failed: {failed}")
    commit_load(spark, mart_root, load_id, counts, loaded_at)
    return read_published(spark, mart_root, "fct_sales_line", load_id)
