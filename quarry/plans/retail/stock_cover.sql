WITH stock AS (
  SELECT nullif(trim(fecha_corte), '')::DATE AS d, nullif(trim(id_sucursal), '')::INTEGER AS b, nullif(trim(id_producto), '')::INTEGER AS p,
         coalesce(nullif(trim(stock_disponible), '')::DECIMAL(28,9), 0) AS amount, nullif(trim(fecha_vencimiento), '')::DATE AS until
  FROM stock_snapshots),
kept AS (SELECT * FROM stock WHERE d IS NOT NULL AND b IS NOT NULL AND p IS NOT NULL),
held AS (SELECT d, b, p, sum(amount) AS available, coalesce(sum(amount) FILTER (until < d), 0) AS expired FROM kept GROUP BY ALL),
sold AS (
  SELECT d, o.id_sucursal AS b, l.id_producto AS p, sum(l.cantidad) AS sold
  FROM (SELECT DISTINCT d FROM kept) c JOIN retail_orders o ON o.fecha BETWEEN date_trunc('month', c.d) AND c.d
  JOIN order_lines l USING (id_venta) GROUP BY ALL)
SELECT d AS fecha_corte, b AS id_sucursal, p AS id_producto, coalesce(available, 0)::DECIMAL(38,9) AS available, coalesce(expired, 0)::DECIMAL(38,9) AS expired,
       coalesce(sold, 0)::BIGINT AS sold, (coalesce(available, 0) - coalesce(expired, 0))::DOUBLE * day(d) / nullif(sold, 0)::DOUBLE AS days_of_cover
FROM held FULL JOIN sold USING (d, b, p)
