WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])') THEN (trim(periodo) || '-01')::DATE END AS d FROM sales_targets),
dated AS (
  SELECT 'retail_orders.fecha' AS source, fecha AS d FROM retail_orders
  UNION ALL SELECT 'sales_targets.periodo', d FROM t
  UNION ALL SELECT 'product_returns.fecha', nullif(trim(fecha), '')::DATE FROM product_returns
  UNION ALL SELECT 'stock_snapshots.fecha_corte', nullif(trim(fecha_corte), '')::DATE FROM stock_snapshots
  UNION ALL SELECT 'stock_snapshots.fecha_vencimiento', nullif(trim(fecha_vencimiento), '')::DATE FROM stock_snapshots
  UNION ALL SELECT 'promotions.fecha_inicio', nullif(trim(fecha_inicio), '')::DATE FROM promotions
  UNION ALL SELECT 'promotions.fecha_fin', nullif(trim(fecha_fin), '')::DATE FROM promotions),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM dated WHERE source IN ('retail_orders.fecha', 'sales_targets.periodo'))
SELECT source, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS dates,
       count(DISTINCT d) FILTER (d < (SELECT lo FROM span) OR d > (SELECT hi FROM span)) AS missing
FROM dated GROUP BY source
UNION ALL SELECT 'sales_calendar.date', lo, hi, hi - lo + 1, 0 FROM span
