WITH st AS (
  SELECT CAST(NULLIF(trim(fecha_corte), '') AS DATE) AS fecha_corte, CAST(NULLIF(trim(id_sucursal), '') AS INTEGER) AS id_sucursal,
         CAST(NULLIF(trim(id_producto), '') AS INTEGER) AS id_producto, NULLIF(trim(lote), '') AS lote
  FROM stock_snapshots),
re AS (SELECT CAST(NULLIF(trim(id_devolucion), '') AS BIGINT) AS id_devolucion FROM product_returns),
ta AS (
  SELECT CASE WHEN regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(trim(periodo) || '-01' AS DATE) END AS periodo,
         CAST(NULLIF(trim(id_sucursal), '') AS INTEGER) AS id_sucursal
  FROM sales_targets),
pr AS (SELECT CAST(NULLIF(trim(id_promocion), '') AS BIGINT) AS id_promocion FROM promotions)
SELECT 'stock_snapshots' AS table_name, 'unique' AS "check",
       concat_ws('|', CAST(fecha_corte AS VARCHAR), CAST(id_sucursal AS VARCHAR), CAST(id_producto AS VARCHAR), lote) AS key_value,
       count(*) AS rows
FROM st WHERE fecha_corte IS NOT NULL AND id_sucursal IS NOT NULL AND id_producto IS NOT NULL AND lote IS NOT NULL
GROUP BY fecha_corte, id_sucursal, id_producto, lote HAVING count(*) > 1
UNION ALL
SELECT 'stock_snapshots', 'not_null', NULL, count(*) FROM st
WHERE fecha_corte IS NULL OR id_sucursal IS NULL OR id_producto IS NULL OR lote IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'product_returns', 'unique', CAST(id_devolucion AS VARCHAR), count(*) FROM re
WHERE id_devolucion IS NOT NULL GROUP BY id_devolucion HAVING count(*) > 1
UNION ALL
SELECT 'product_returns', 'not_null', NULL, count(*) FROM re WHERE id_devolucion IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sales_targets', 'unique', concat_ws('|', CAST(periodo AS VARCHAR), CAST(id_sucursal AS VARCHAR)), count(*) FROM ta
WHERE periodo IS NOT NULL AND id_sucursal IS NOT NULL GROUP BY periodo, id_sucursal HAVING count(*) > 1
UNION ALL
SELECT 'sales_targets', 'not_null', NULL, count(*) FROM ta WHERE periodo IS NULL OR id_sucursal IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'promotions', 'unique', CAST(id_promocion AS VARCHAR), count(*) FROM pr
WHERE id_promocion IS NOT NULL GROUP BY id_promocion HAVING count(*) > 1
UNION ALL
SELECT 'promotions', 'not_null', NULL, count(*) FROM pr WHERE id_promocion IS NULL HAVING count(*) > 0
