"""Data tests and reconciliations of the retail layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import blank_to_null, strip
from quarry.operators import checks
from quarry.plans.retail.catalog import CSV_KEYS, LINE_COLUMNS, SOURCE_KEYS
from quarry.plans.retail.staging import PERIOD_PATTERN


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_checks(staged: dict[str, DataFrame]) -> DataFrame:
    """Repeated natural keys (check ``unique``) and rows with a NULL key column (``not_null``)."""
    parts = []
    for table, key in CSV_KEYS.items():
        df = staged[table]
        dup = checks.check_unique(df, key).select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("check"), _key_text(key).alias("key_value"),
            F.col("rows").cast("bigint").alias("rows"))
        nulls = checks.check_not_null(df, key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("check"),
            F.lit(None).cast("string").alias("key_value"), "rows")
        parts += [dup, nulls]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(lines: DataFrame, sales: DataFrame, products: DataFrame, customers: DataFrame,
                      branches: DataFrame, returns: DataFrame) -> DataFrame:
    """Child keys with no parent, per relation; a NULL child key is an orphan."""
    relations = [
        ("order_lines.id_venta", lines, "id_venta", sales, "id_venta"),
        ("order_lines.id_producto", lines, "id_producto", products, "id_producto"),
        ("retail_orders.id_cliente", sales, "id_cliente", customers, "id_cliente"),
        ("retail_orders.id_sucursal", sales, "id_sucursal", branches, "id_sucursal"),
        ("product_returns.id_venta", returns, "id_venta", sales, "id_venta"),
        ("product_returns.id_producto", returns, "id_producto", products, "id_producto"),
    ]
    out = None
    for name, child, ck, parent, pk in relations:
        part = checks.check_references(child, parent, ck, pk).select(
            F.lit(name).alias("relation"), F.col(ck).cast("bigint").alias("missing_key"),
            F.col("rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def join_fanout_check(fact: DataFrame, customers: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    parts = [("customer", customers, "id_cliente"), ("product", products, "id_producto"),
             ("branch", branches, "id_sucursal")]
    out = None
    for name, dim, key in parts:
        part = checks.join_fanout(fact, dim, key, key, "subtotal").select(
            F.lit(name).alias("dimension"), "duplicate_keys", "unmatched_lines", "multi_matched_lines",
            "totals_equal")
        out = part if out is None else out.unionByName(part)
    return out


def dimension_coverage(fact: DataFrame, customers: DataFrame, products: DataFrame, branches: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Fact rows, distinct sales and rows whose key is found, per dimension."""
    flagged = fact
    dims = [("customer", customers, "id_cliente", "id_cliente"), ("product", products, "id_producto", "id_producto"),
            ("branch", branches, "id_sucursal", "id_sucursal"), ("date", calendar, "date", "fecha")]
    for name, dim, dkey, fkey in dims:
        keys = dim.select(F.col(dkey).alias(f"__k_{name}")).distinct().withColumn(f"__m_{name}", F.lit(True))
        flagged = flagged.join(keys, flagged[fkey] == keys[f"__k_{name}"], "left").drop(f"__k_{name}")
    agg = flagged.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("id_venta").alias("distinct_sales"),
                      *[F.count_if(F.col(f"__m_{n}").isNotNull()).alias(f"m_{n}") for n, *_ in dims])
    pairs = ", ".join(f"'{n}', m_{n}" for n, *_ in dims)
    return agg.selectExpr(f"stack({len(dims)}, {pairs}) as (dimension, matched_rows)", "fact_rows",
                          "distinct_sales").select("dimension", "fact_rows", "distinct_sales",
                                                   F.col("matched_rows").cast("bigint"))


def sales_totals_reconcile(source_lines: DataFrame, fact: DataFrame) -> DataFrame:
    measures = {
        "rows": F.count(F.lit(1)),
        "distinct_id_detalle": F.count_distinct("id_detalle"),
        "distinct_id_venta": F.count_distinct("id_venta"),
        "quantity": F.sum("cantidad"),
        "subtotal": F.sum("subtotal"),
    }
    return checks.reconcile_measures(source_lines, fact, measures).select("measure", "source_value", "fact_value",
                                                                          "equal")


def source_fact_keyed_diff(source_lines: DataFrame, fact: DataFrame) -> DataFrame:
    shared = [c for c in LINE_COLUMNS if c != "id_detalle"]
    return checks.keyed_diff(source_lines, fact, "id_detalle", shared, left_name="missing_in_fact",
                             right_name="missing_in_source")


def monthly_summary_reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Groups missing from or extra in the stored summary, differing measures, and stored
    periods that are not month starts."""
    key = ["month_start", "id_sucursal"]
    measures = ["lines", "sales", "quantity", "subtotal"]
    s = stored.select(*key, *[F.col(m).alias("s_" + m) for m in measures], F.lit(True).alias("__s"))
    r = recomputed.select(*key, *[F.col(m).alias("r_" + m) for m in measures], F.lit(True).alias("__r"))
    j = s.join(r, key, "full")
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col("s_" + m).eqNullSafe(F.col("r_" + m))
    issues = F.array_compact(F.array(
        F.when(F.col("__s").isNull(), F.lit("missing")),
        F.when(F.col("__r").isNull(), F.lit("extra")),
        F.when(F.col("__s").isNotNull() & F.col("__r").isNotNull() & differs, F.lit("measure")),
        F.when(F.col("__s").isNotNull() & (F.col("month_start") != F.trunc("month_start", "month")),
               F.lit("not_month_start")),
    ))
    return j.select(*key, F.explode(issues).alias("issue"))


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    return customers.join(sales.select("id_cliente"), "id_cliente", "left_anti").select("id_cliente", "nombre")


def members_without_facts_agree(staging_customers: DataFrame, mart_customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers without sales that appear in only one of staging and the mart (must be empty)."""
    a = customers_without_sales(staging_customers, sales)
    b = customers_without_sales(mart_customers, sales)
    return checks.multiset_diff(a, b, ["id_cliente", "nombre"], "staging_only", "mart_only")


def table_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if not c.startswith("_etl_")]
        part = checks.table_fingerprint(df, cols).select(F.lit(name).alias("table_name"), "rows", "fingerprint")
        out = part if out is None else out.unionByName(part)
    return out


def normalized_csv(df: DataFrame) -> DataFrame:
    """CSV text stripped and blank as NULL, so both sides of a comparison agree on spacing."""
    return df.select(*[blank_to_null(c).alias(c) for c in df.columns])


def raw_source_multiset_diff(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table, rows on one side only between source and raw copy, counting duplicates."""
    out = None
    for table, (source, raw) in pairs.items():
        cols = [c for c in source.columns if not c.startswith("_etl_")]
        diff = checks.multiset_diff(source.select(*cols), raw.select(*cols), cols, "source_only", "raw_only")
        part = diff.select(F.lit(table).alias("table_name"), "direction",
                           F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"), "surplus")
        out = part if out is None else out.unionByName(part)
    return out


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Dates whose next calendar row is not the following day, NULL dates, and a count that
    differs from the span. Uses an anti join on ``date + 1`` instead of an ordered window."""
    dates = calendar.select("date")
    top = dates.agg(F.max("date")).scalar()
    nxt = dates.select(F.date_sub("date", 1).alias("date")).distinct()
    gaps = (dates.where(F.col("date").isNotNull() & (F.col("date") < top))
            .join(nxt, "date", "left_anti").select("date", F.lit("gap").alias("issue")))
    nulls = dates.where(F.col("date").isNull()).select("date", F.lit("null_date").alias("issue"))
    stats = dates.agg(F.count("date").alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi"),
                      F.count_distinct("date").alias("nd"))
    mismatch = stats.where((F.col("n") != F.datediff("hi", "lo") + 1) | (F.col("n") != F.col("nd"))).select(
        F.lit(None).cast("date").alias("date"), F.lit("count_mismatch").alias("issue"))
    return gaps.unionByName(nulls).unionByName(mismatch)


def stock_anomalies(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.coalesce(F.col("stock_disponible") > F.col("stock_maximo"), F.lit(False))).alias("above_max"),
                        F.count_if(F.coalesce(F.col("expired"), F.lit(False))).alias("expired"))


def subtotal_rounding_audit(lines: DataFrame) -> DataFrame:
    """Lines whose recorded subtotal differs from the exact product rounded half-up or half-even."""
    exact = F.col("cantidad").cast("decimal(10,0)") * F.col("precio_unitario") * (F.lit(1) - F.col("descuento"))
    half_up = F.round(exact, 2).cast("decimal(14,2)")
    half_even = F.bround(exact, 2).cast("decimal(14,2)")
    out = lines.select("id_detalle", "subtotal", half_up.alias("recomputed_half_up"),
                       half_even.alias("recomputed_half_even"))
    out = out.withColumn("differs_half_up", ~F.col("subtotal").eqNullSafe(F.col("recomputed_half_up"))).withColumn(
        "differs_half_even", ~F.col("subtotal").eqNullSafe(F.col("recomputed_half_even")))
    return out.where(F.col("differs_half_up") | F.col("differs_half_even"))


def target_period_check(raw_targets: DataFrame) -> DataFrame:
    period = strip("periodo")
    return raw_targets.where((period != "") & ~period.rlike(PERIOD_PATTERN)).select("periodo", "id_sucursal")


def overlapping_promotions(promotions: DataFrame) -> DataFrame:
    """Pairs of promotions of one category whose inclusive date ranges overlap.

    Two ranges overlap exactly when the later start lies inside the earlier range. Each
    promotion is expanded to the days it covers and joined on (category, day) with the
    start day of the other promotion, so only overlapping pairs are ever formed, each once.
    """
    p = promotions.where(F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull()
                         & (F.col("fecha_inicio") <= F.col("fecha_fin")) & F.col("id_promocion").isNotNull())
    covered = p.select("id_categoria", F.col("id_promocion").alias("id_x"), F.col("fecha_inicio").alias("start_x"),
                       F.explode(F.sequence("fecha_inicio", "fecha_fin")).alias("day"))
    starts = p.select("id_categoria", F.col("id_promocion").alias("id_y"), F.col("fecha_inicio").alias("day"))
    pairs = covered.join(starts, ["id_categoria", "day"]).where(
        (F.col("start_x") < F.col("day")) | ((F.col("start_x") == F.col("day")) & (F.col("id_x") < F.col("id_y"))))
    return pairs.select("id_categoria", F.least("id_x", "id_y").alias("id_a"),
                        F.greatest("id_x", "id_y").alias("id_b")).where(F.col("id_a") != F.col("id_b")).distinct()


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(SOURCE_KEYS[name])).alias("grain"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
