SELECT CAST(NULLIF(trim(id_devolucion), '') AS BIGINT) AS id_devolucion,
       CAST(NULLIF(trim(fecha), '') AS DATE) AS fecha,
       CAST(NULLIF(trim(id_venta), '') AS BIGINT) AS id_venta,
       CAST(NULLIF(trim(id_producto), '') AS INTEGER) AS id_producto,
       CAST(NULLIF(trim(cantidad), '') AS DECIMAL(38,9)) AS cantidad,
       NULLIF(trim(motivo), '') AS motivo
FROM product_returns
ORDER BY fecha, id_devolucion
