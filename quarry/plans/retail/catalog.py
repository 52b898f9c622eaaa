"""Sources of the retail workload and their natural keys."""

# Operational tables (typed, constrained) -> key columns.
OPERATIONAL_KEYS = {
    "branches": ["id_sucursal"],
    "retail_products": ["id_producto"],
    "shoppers": ["id_cliente"],
    "retail_orders": ["id_venta"],
    "order_lines": ["id_detalle"],
}

# Raw CSV text tables -> natural key columns (not enforced by the source).
CSV_KEYS = {
    "stock_snapshots": ["fecha_corte", "id_sucursal", "id_producto", "lote"],
    "product_returns": ["id_devolucion"],
    "sales_targets": ["periodo", "id_sucursal"],
    "promotions": ["id_promocion"],
}

SOURCE_KEYS = {**OPERATIONAL_KEYS, **CSV_KEYS}

# Staging types of the CSV tables, column by column.
CSV_TYPES = {
    "stock_snapshots": {
        "fecha_corte": "date", "id_sucursal": "int", "id_producto": "int",
        "stock_disponible": "decimal(38,9)", "stock_minimo": "decimal(38,9)", "stock_maximo": "decimal(38,9)",
        "lote": "string", "fecha_vencimiento": "date",
    },
    "product_returns": {
        "id_devolucion": "bigint", "fecha": "date", "id_venta": "bigint", "id_producto": "int",
        "cantidad": "decimal(38,9)", "motivo": "string",
    },
    "sales_targets": {
        "periodo": "date", "id_sucursal": "int", "meta_ventas": "decimal(38,9)", "meta_unidades": "decimal(38,9)",
    },
    "promotions": {
        "id_promocion": "bigint", "nombre": "string", "fecha_inicio": "date", "fecha_fin": "date",
        "id_categoria": "int", "porcentaje_descuento": "decimal(38,9)",
    },
}

# Dates of the sources, by table.
DATE_COLUMNS = [
    ("retail_orders", "fecha"), ("sales_targets", "periodo"), ("product_returns", "fecha"), ("stock_snapshots", "fecha_corte"),
    ("stock_snapshots", "fecha_vencimiento"), ("promotions", "fecha_inicio"), ("promotions", "fecha_fin"),
]

SALE_COLUMNS = ["fecha", "id_cliente", "id_sucursal", "canal", "metodo_pago", "estado"]
LINE_COLUMNS = ["id_detalle", "id_venta", "id_producto", "cantidad", "precio_unitario", "descuento", "subtotal"]
