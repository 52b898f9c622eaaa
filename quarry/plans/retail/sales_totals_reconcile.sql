WITH f AS (SELECT l.* FROM order_lines l JOIN retail_orders o ON o.id_venta = l.id_venta),
s AS (SELECT count(*) AS n, count(DISTINCT id_detalle) AS d1, count(DISTINCT id_venta) AS d2, sum(cantidad) AS q,
             sum(subtotal) AS t FROM order_lines),
t AS (SELECT count(*) AS n, count(DISTINCT id_detalle) AS d1, count(DISTINCT id_venta) AS d2, sum(cantidad) AS q,
             sum(subtotal) AS t FROM f),
m AS (
  SELECT 'rows' AS measure, CAST(s.n AS DECIMAL(38,2)) AS source_value, CAST(t.n AS DECIMAL(38,2)) AS fact_value FROM s, t
  UNION ALL SELECT 'distinct_id_detalle', CAST(s.d1 AS DECIMAL(38,2)), CAST(t.d1 AS DECIMAL(38,2)) FROM s, t
  UNION ALL SELECT 'distinct_id_venta', CAST(s.d2 AS DECIMAL(38,2)), CAST(t.d2 AS DECIMAL(38,2)) FROM s, t
  UNION ALL SELECT 'quantity', CAST(s.q AS DECIMAL(38,2)), CAST(t.q AS DECIMAL(38,2)) FROM s, t
  UNION ALL SELECT 'subtotal', CAST(s.t AS DECIMAL(38,2)), CAST(t.t AS DECIMAL(38,2)) FROM s, t)
SELECT measure, source_value, fact_value, source_value IS NOT DISTINCT FROM fact_value AS equal FROM m
