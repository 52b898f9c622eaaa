WITH e AS (
  SELECT l.id_detalle, l.id_venta, o.fecha, o.id_sucursal, l.id_producto, l.cantidad, l.subtotal
  FROM order_lines l LEFT JOIN retail_orders o ON o.id_venta = l.id_venta)
, g AS (SELECT id_producto, CAST(sum(cantidad) AS BIGINT) AS quantity, count(*) AS lines FROM e GROUP BY id_producto)
SELECT g.id_producto, p.nombre AS producto, g.quantity, g.lines
FROM g JOIN retail_products p ON p.id_producto = g.id_producto
