SELECT l.id_detalle, l.id_venta, o.fecha, o.id_cliente, o.id_sucursal, l.id_producto, l.cantidad,
       l.precio_unitario, l.descuento, l.subtotal, o.canal, o.metodo_pago, o.estado
FROM order_lines l
JOIN retail_orders o ON o.id_venta = l.id_venta
