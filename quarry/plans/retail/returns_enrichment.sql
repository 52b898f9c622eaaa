WITH r AS (
  SELECT CAST(NULLIF(trim(id_devolucion), '') AS BIGINT) AS id_devolucion,
         CAST(NULLIF(trim(fecha), '') AS DATE) AS fecha,
         CAST(NULLIF(trim(id_venta), '') AS BIGINT) AS id_venta,
         CAST(NULLIF(trim(id_producto), '') AS INTEGER) AS id_producto,
         CAST(NULLIF(trim(cantidad), '') AS DECIMAL(38,9)) AS cantidad,
         NULLIF(trim(motivo), '') AS motivo
  FROM product_returns)
SELECT r.id_devolucion, r.fecha, r.id_venta, o.fecha AS fecha_venta, o.id_cliente, o.id_sucursal, r.id_producto,
       p.sku, p.nombre AS producto, r.cantidad, r.motivo
FROM r
LEFT JOIN retail_orders o ON o.id_venta = r.id_venta
LEFT JOIN retail_products p ON p.id_producto = r.id_producto
