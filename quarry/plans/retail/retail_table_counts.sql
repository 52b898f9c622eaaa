SELECT 'branches' AS table_name, 'id_sucursal' AS grain, count(*) AS rows FROM branches
UNION ALL SELECT 'retail_products', 'id_producto', count(*) FROM retail_products
UNION ALL SELECT 'shoppers', 'id_cliente', count(*) FROM shoppers
UNION ALL SELECT 'retail_orders', 'id_venta', count(*) FROM retail_orders
UNION ALL SELECT 'order_lines', 'id_detalle', count(*) FROM order_lines
UNION ALL SELECT 'stock_snapshots', 'fecha_corte, id_sucursal, id_producto, lote', count(*) FROM stock_snapshots
UNION ALL SELECT 'product_returns', 'id_devolucion', count(*) FROM product_returns
UNION ALL SELECT 'sales_targets', 'periodo, id_sucursal', count(*) FROM sales_targets
UNION ALL SELECT 'promotions', 'id_promocion', count(*) FROM promotions
