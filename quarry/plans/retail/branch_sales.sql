WITH e AS (
  SELECT l.id_detalle, l.id_venta, o.fecha, o.id_sucursal, l.id_producto, l.cantidad, l.subtotal
  FROM order_lines l LEFT JOIN retail_orders o ON o.id_venta = l.id_venta)
, g AS (SELECT id_sucursal, count(*) AS lines, count(DISTINCT id_venta) AS sales, CAST(sum(cantidad) AS BIGINT) AS quantity, CAST(sum(subtotal) AS DECIMAL(24,2)) AS subtotal FROM e GROUP BY id_sucursal)
SELECT g.id_sucursal, b.nombre AS sucursal, g.lines, g.sales, g.quantity, g.subtotal
FROM g JOIN branches b ON b.id_sucursal = g.id_sucursal
