WITH sales AS (
  SELECT date_trunc('month', o.fecha)::DATE AS m, o.id_sucursal AS b, sum(l.subtotal)::DECIMAL(24,2) AS subtotal, sum(l.cantidad)::BIGINT AS quantity
  FROM order_lines l LEFT JOIN retail_orders o USING (id_venta) GROUP BY 1, 2),
targets AS (
  SELECT CASE WHEN regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])') THEN (trim(periodo) || '-01')::DATE END AS p,
         nullif(trim(id_sucursal), '')::INTEGER AS b, nullif(trim(meta_ventas), '')::DECIMAL(38,9) AS mv,
         nullif(trim(meta_unidades), '')::DECIMAL(38,9) AS mu
  FROM sales_targets),
rows AS (
  SELECT p, t.b, mv, mu, CASE WHEN p IS NOT NULL AND t.b IS NOT NULL THEN coalesce(subtotal, 0) END AS subtotal,
         CASE WHEN p IS NOT NULL AND t.b IS NOT NULL THEN coalesce(quantity, 0) END AS quantity
  FROM targets t LEFT JOIN sales s ON p = m AND t.b = s.b
  UNION ALL
  SELECT m, b, NULL, NULL, subtotal, quantity FROM sales s WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.p = s.m AND t.b = s.b))
SELECT p AS periodo, b AS id_sucursal, nombre AS sucursal, mv AS meta_ventas, mu AS meta_unidades, subtotal::DECIMAL(24,2) AS subtotal,
       quantity::BIGINT AS quantity, subtotal::DOUBLE / nullif(mv::DOUBLE, 0) AS sales_attainment, quantity::DOUBLE / nullif(mu::DOUBLE, 0) AS units_attainment
FROM rows LEFT JOIN branches ON id_sucursal = b
