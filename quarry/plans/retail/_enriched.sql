WITH e AS (
  SELECT l.id_detalle, l.id_venta, o.fecha, o.id_sucursal, l.id_producto, l.cantidad, l.subtotal
  FROM order_lines l LEFT JOIN retail_orders o ON o.id_venta = l.id_venta)
