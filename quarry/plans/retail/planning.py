"""Targets, stock cover and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def branch_target_attainment(targets: DataFrame, monthly: DataFrame, branches: DataFrame) -> DataFrame:
    """Monthly sales of each branch beside its targets, with the share of each target attained.

    Every target keeps a row, and so does every month and branch with sales but no target. A NULL
    period or branch matches nothing.
    """
    sales = monthly.select(F.col("month_start").alias("s_month"), F.col("id_sucursal").alias("s_branch"), "subtotal", "quantity")
    own = targets.select("periodo", "id_sucursal", "meta_ventas", "meta_unidades", F.lit(True).alias("is_target"))
    both = own.join(sales, (F.col("periodo") == F.col("s_month")) & (F.col("id_sucursal") == F.col("s_branch")), "full")
    named = F.col("periodo").isNotNull() & F.col("id_sucursal").isNotNull()
    rows = both.select(
        F.when(F.col("is_target"), F.col("periodo")).otherwise(F.col("s_month")).alias("periodo"),
        F.when(F.col("is_target"), F.col("id_sucursal")).otherwise(F.col("s_branch")).alias("id_sucursal"),
        "meta_ventas", "meta_unidades",
        F.coalesce("subtotal", F.when(named, F.lit(0))).cast("decimal(24,2)").alias("subtotal"),
        F.coalesce("quantity", F.when(named, F.lit(0))).cast("bigint").alias("quantity"))

    def attained(value: str, target: str):
        return F.try_divide(F.col(value).cast("double"), F.col(target).cast("double"))

    names = branches.select("id_sucursal", F.col("nombre").alias("sucursal"))
    return rows.join(names, "id_sucursal", "left").select(
        "periodo", "id_sucursal", "sucursal", "meta_ventas", "meta_unidades", "subtotal", "quantity",
        attained("subtotal", "meta_ventas").alias("sales_attainment"), attained("quantity", "meta_unidades").alias("units_attainment"))


def stock_cover(stock: DataFrame, lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Usable stock at each cut-off date against the sales of its month up to that date.

    A row for each date, branch and product with stock or sales; ``days_of_cover`` says how long
    the stock that hasn't expired lasts at the rate of those sales, NULL without sales.
    """
    key = ["fecha_corte", "id_sucursal", "id_producto"]
    kept = stock.dropna(subset=key)
    amount = F.coalesce("stock_disponible", F.lit(0))
    held = kept.groupBy(*key).agg(
        F.sum(amount).alias("available"),
        F.sum(F.when(F.col("fecha_vencimiento") < F.col("fecha_corte"), amount).otherwise(0)).alias("expired"))
    # sales are added up per day first, so a day is repeated only for the cut-offs of its month
    daily = lines.join(sales.select("id_venta", "fecha", "id_sucursal"), "id_venta").dropna(subset=["id_sucursal", "id_producto"]).groupBy(
        "fecha", "id_sucursal", "id_producto").agg(F.sum("cantidad").alias("units"))
    dates = kept.select("fecha_corte").distinct().withColumn("month", F.trunc("fecha_corte", "month"))
    sold = daily.withColumn("month", F.trunc("fecha", "month")).join(dates, "month").where("fecha <= fecha_corte").groupBy(*key).agg(
        F.sum("units").alias("sold"))
    rows = held.join(sold, key, "full").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("decimal(38,9)").alias(c) for c in ("available", "expired")],
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"))
    usable = (F.col("available") - F.col("expired")).cast("double")
    return rows.withColumn("days_of_cover", F.try_divide(usable * F.dayofmonth("fecha_corte"), F.col("sold").cast("double")))


def product_affinity(lines: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products that occur in a common sale.

    A sale's products meet in one array, which the number of products bounds, and its pairs are
    added up before they are exchanged.
    """
    baskets = lines.where("id_venta is not null").groupBy("id_venta").agg(F.sort_array(F.collect_set("id_producto")).alias("products"))
    pairs = baskets.select("products", F.posexplode("products").alias("at", "id_a")).select(
        "id_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("id_b"))
    both = pairs.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("sales_both"))
    single = lines.where("id_venta is not null and id_producto is not null").groupBy("id_producto").agg(F.count_distinct("id_venta").alias("n"))
    n = lines.agg(F.count_distinct("id_venta")).scalar()
    for side in ("a", "b"):
        both = both.join(single.select(F.col("id_producto").alias(f"id_{side}"), F.col("n").alias(f"sales_{side}")), f"id_{side}")
    return both.withColumn("n", n).select(
        "id_a", "id_b", "sales_a", "sales_b", "sales_both", (F.col("sales_both") / F.col("n")).alias("support"),
        (F.col("sales_both") / F.col("sales_a")).alias("confidence_ab"), (F.col("sales_both") / F.col("sales_b")).alias("confidence_ba"),
        (F.col("sales_both").cast("double") * F.col("n") / (F.col("sales_a").cast("double") * F.col("sales_b"))).alias("lift"))
