WITH f AS (SELECT l.id_detalle, l.id_venta, l.id_producto, o.fecha, o.id_cliente, o.id_sucursal
           FROM order_lines l JOIN retail_orders o ON o.id_venta = l.id_venta),
d AS (
  SELECT fecha AS d FROM retail_orders
  UNION ALL
  SELECT CAST(trim(periodo) || '-01' AS DATE) FROM sales_targets
  WHERE regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])')),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d)
SELECT 'customer' AS dimension, count(*) AS fact_rows, count(DISTINCT id_venta) AS distinct_sales,
       count(*) FILTER (WHERE id_cliente IN (SELECT id_cliente FROM shoppers)) AS matched_rows FROM f
UNION ALL SELECT 'product', count(*), count(DISTINCT id_venta),
       count(*) FILTER (WHERE id_producto IN (SELECT id_producto FROM retail_products)) FROM f
UNION ALL SELECT 'branch', count(*), count(DISTINCT id_venta),
       count(*) FILTER (WHERE id_sucursal IN (SELECT id_sucursal FROM branches)) FROM f
UNION ALL SELECT 'date', count(*), count(DISTINCT id_venta),
       count(*) FILTER (WHERE fecha BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b)) FROM f
