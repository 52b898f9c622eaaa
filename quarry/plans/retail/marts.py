"""Enrichment, marts and listings of the retail workload.

Branches and products are small dimensions; the planner broadcasts them when their measured
size is under the broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dimensional import calendar_dense
from quarry.plans.retail.catalog import LINE_COLUMNS, SALE_COLUMNS


def sales_line_enrichment(lines: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every line, left-joined to its sale header and product; recorded subtotal unchanged."""
    s = sales.select("id_venta", *SALE_COLUMNS)
    p = products.select("id_producto", "sku", F.col("nombre").alias("producto"), "id_categoria", "id_marca")
    out = lines.join(s, "id_venta", "left").join(p, "id_producto", "left")
    return out.select("id_detalle", "id_venta", "fecha", "id_cliente", "id_sucursal", "canal", "metodo_pago",
                      "estado", "id_producto", "sku", "producto", "id_categoria", "id_marca", "cantidad",
                      "precio_unitario", "descuento", "subtotal")


def sales_line_fact(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """The published line fact: lines with their sale's header columns (inner join)."""
    s = sales.select("id_venta", *SALE_COLUMNS)
    out = lines.join(s, "id_venta", "inner")
    return out.select("id_detalle", "id_venta", "fecha", "id_cliente", "id_sucursal", "id_producto", "cantidad",
                      "precio_unitario", "descuento", "subtotal", "canal", "metodo_pago", "estado")


def returns_enrichment(returns: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Staged returns joined to the sale header and the product, not to sale lines."""
    s = sales.select("id_venta", F.col("fecha").alias("fecha_venta"), "id_cliente", "id_sucursal")
    p = products.select("id_producto", "sku", F.col("nombre").alias("producto"))
    out = returns.join(s, "id_venta", "left").join(p, "id_producto", "left")
    return out.select("id_devolucion", "fecha", "id_venta", "fecha_venta", "id_cliente", "id_sucursal",
                      "id_producto", "sku", "producto", "cantidad", "motivo")


def inventory_snapshot(stock: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Staged stock with names, ``expired`` (expiry before cut-off) and days to expiry."""
    b = branches.select("id_sucursal", F.col("nombre").alias("sucursal"))
    p = products.select("id_producto", F.col("nombre").alias("producto"))
    out = stock.join(b, "id_sucursal", "left").join(p, "id_producto", "left")
    return out.select(
        "fecha_corte", "id_sucursal", "sucursal", "id_producto", "producto", "lote", "stock_disponible",
        "stock_minimo", "stock_maximo", "fecha_vencimiento",
        (F.col("fecha_vencimiento") < F.col("fecha_corte")).alias("expired"),
        F.datediff("fecha_vencimiento", "fecha_corte").cast("int").alias("days_to_expiry"),
    )


def sales_calendar(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest sale date or valid target month start."""
    dates = sales.select(F.col("fecha").alias("d")).unionByName(targets.select(F.col("periodo").alias("d")))
    bounds = dates.agg(F.min("d").alias("low"), F.max("d").alias("high"))
    return calendar_dense(bounds)


def _sales_measures():
    return [F.count(F.lit(1)).alias("lines"), F.count_distinct("id_venta").alias("sales"),
            F.sum("cantidad").cast("bigint").alias("quantity"), F.sum("subtotal").cast("decimal(24,2)").alias("subtotal")]


def monthly_branch_sales(enriched: DataFrame) -> DataFrame:
    """Lines, distinct sales, quantity and recorded subtotal per month start and branch."""
    return enriched.groupBy(F.trunc("fecha", "month").alias("month_start"), "id_sucursal").agg(*_sales_measures())


def branch_sales(enriched: DataFrame, branches: DataFrame) -> DataFrame:
    per_branch = enriched.groupBy("id_sucursal").agg(*_sales_measures())
    b = branches.select("id_sucursal", F.col("nombre").alias("sucursal"))
    return per_branch.join(b, "id_sucursal", "inner").select("id_sucursal", "sucursal", "lines", "sales",
                                                             "quantity", "subtotal")


def product_quantities(enriched: DataFrame, products: DataFrame) -> DataFrame:
    per_product = enriched.groupBy("id_producto").agg(F.sum("cantidad").cast("bigint").alias("quantity"),
                                                      F.count(F.lit(1)).alias("lines"))
    p = products.select("id_producto", F.col("nombre").alias("producto"))
    return per_product.join(p, "id_producto", "inner").select("id_producto", "producto", "quantity", "lines")


def stock_by_cutoff(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("fecha_corte", "id_sucursal").agg(
        F.sum("stock_disponible").cast("decimal(38,9)").alias("stock"), F.count(F.lit(1)).alias("lots"))


def lot_listing(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("fecha_corte", "id_sucursal", "id_producto", "lote", "stock_disponible").orderBy(
        "fecha_corte", "id_sucursal", "id_producto", "lote")


def expiry_listing(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("fecha_vencimiento").isNotNull()).select(
        "fecha_corte", "id_sucursal", "id_producto", "lote", "fecha_vencimiento", "expired", "days_to_expiry"
    ).orderBy(F.asc("fecha_corte"), F.desc("expired"), F.asc("fecha_vencimiento"))


def returns_listing(enriched_returns: DataFrame) -> DataFrame:
    return enriched_returns.select("id_devolucion", "fecha", "id_venta", "id_producto", "cantidad", "motivo").orderBy(
        "fecha", "id_devolucion")


def customer_dim(customers: DataFrame) -> DataFrame:
    return customers.select("id_cliente", "nit", "nombre", "tipo_cliente", "municipio", "departamento", "fecha_alta")


def product_dim(products: DataFrame) -> DataFrame:
    return products.select("id_producto", "sku", "nombre", "id_categoria", "id_marca", "unidad_medida", "costo_base",
                           "precio_lista", "activo")


def branch_dim(branches: DataFrame) -> DataFrame:
    return branches.select("id_sucursal", "nombre", "ciudad", "departamento")


def line_columns() -> list[str]:
    return list(LINE_COLUMNS)
