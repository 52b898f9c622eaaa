SELECT CAST(NULLIF(trim(fecha_corte), '') AS DATE) AS fecha_corte,
       CAST(NULLIF(trim(id_sucursal), '') AS INTEGER) AS id_sucursal,
       CAST(NULLIF(trim(id_producto), '') AS INTEGER) AS id_producto,
       CAST(NULLIF(trim(stock_disponible), '') AS DECIMAL(38,9)) AS stock_disponible,
       CAST(NULLIF(trim(stock_minimo), '') AS DECIMAL(38,9)) AS stock_minimo,
       CAST(NULLIF(trim(stock_maximo), '') AS DECIMAL(38,9)) AS stock_maximo,
       NULLIF(trim(lote), '') AS lote,
       CAST(NULLIF(trim(fecha_vencimiento), '') AS DATE) AS fecha_vencimiento
FROM stock_snapshots
