SELECT l.id_detalle, l.id_venta, o.fecha, o.id_cliente, o.id_sucursal, o.canal, o.metodo_pago, o.estado,
       l.id_producto, p.sku, p.nombre AS producto, p.id_categoria, p.id_marca, l.cantidad, l.precio_unitario,
       l.descuento, l.subtotal
FROM order_lines l
LEFT JOIN retail_orders o ON o.id_venta = l.id_venta
LEFT JOIN retail_products p ON p.id_producto = l.id_producto
