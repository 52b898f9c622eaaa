"""Tests of the retail sources as they are staged, reported whatever becomes of the run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import checks
from quarry.plans.retail.catalog import SOURCE_KEYS
from quarry.plans.retail.checks import source_fact_keyed_diff, target_period_check
from quarry.plans.retail.marts import sales_line_fact

#: Tables of which every column is tested for NULL, not only the key.
COMPLETE_TABLES = ["retail_orders", "product_returns"]
UNIQUE_VALUES = [*SOURCE_KEYS.items(), ("retail_products", ["sku"])]
#: Child table and column -> table that the column identifies by its own key.
REFERENCES = [
    ("order_lines", "id_venta", "retail_orders"), ("order_lines", "id_producto", "retail_products"),
    ("retail_orders", "id_cliente", "shoppers"), ("retail_orders", "id_sucursal", "branches"),
    ("stock_snapshots", "id_sucursal", "branches"), ("stock_snapshots", "id_producto", "retail_products"),
    ("sales_targets", "id_sucursal", "branches"),
    ("product_returns", "id_venta", "retail_orders"), ("product_returns", "id_producto", "retail_products"),
]
#: Findings that never stop a run: malformed target periods, the NULL keys they leave, and
#: returns without a reason.
WARNINGS = [("sales_targets", "period_format", "periodo"), ("sales_targets", "not_null", "periodo"), ("product_returns", "not_null", "motivo")]


def _named(table: str, test: str, tested: str | Column, rows: Column | str) -> list[Column]:
    tested = F.lit(tested) if isinstance(tested, str) else tested
    rows = F.col(rows) if isinstance(rows, str) else rows
    return [F.lit(table).alias("table_name"), F.lit(test).alias("test"), tested.alias("tested"), rows.cast("bigint").alias("offending_rows")]


def _counted(df: DataFrame, table: str, test: str, tested: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(*_named(table, test, tested, "n"))


def source_tests(sources: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """One row per test: ``table_name, test, tested`` (columns) and ``offending_rows``.

    ``not_null`` counts rows, all columns of a table in one scan; ``unique`` counts values that
    occur more than once, without those that hold a NULL; ``reference`` counts rows whose value is
    missing in the table it identifies; ``period_format`` counts malformed target periods;
    ``source_match`` counts lines that the line fact lacks or holds differently.
    """
    parts = []
    for table, key in SOURCE_KEYS.items():
        df = staged[table]
        columns = df.columns if table in COMPLETE_TABLES else key
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        each = F.inline(F.array(*[F.struct(F.lit(c).alias("tested"), F.col(c).alias("n")) for c in columns]))
        parts.append(nulls.select(each).select(*_named(table, "not_null", F.col("tested"), "n")))
    for table, columns in UNIQUE_VALUES:
        parts.append(_counted(checks.check_unique(staged[table], columns), table, "unique", ", ".join(columns)))
    for table, column, parent in REFERENCES:
        orphans = checks.check_references(staged[table], staged[parent], column, SOURCE_KEYS[parent][0], allow_null=True)
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")).select(*_named(table, "reference", column, "n")))
    parts.append(_counted(target_period_check(sources["sales_targets"]), "sales_targets", "period_format", "periodo"))
    fact = sales_line_fact(staged["order_lines"], staged["retail_orders"])
    parts.append(_counted(source_fact_keyed_diff(staged["order_lines"], fact), "order_lines", "source_match", "id_detalle"))
    return reduce(DataFrame.unionByName, parts)


def blocking_failures(report: DataFrame) -> list[str]:
    """Names of the failed tests that keep a run from publishing."""
    failed = report.where("offending_rows > 0").collect()
    return sorted(f"{r.table_name} {r.test} ({r.tested})" for r in failed if (r.table_name, r.test, r.tested) not in WARNINGS)
