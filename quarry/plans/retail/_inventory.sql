WITH s AS (
  SELECT CAST(NULLIF(trim(fecha_corte), '') AS DATE) AS fecha_corte,
         CAST(NULLIF(trim(id_sucursal), '') AS INTEGER) AS id_sucursal,
         CAST(NULLIF(trim(id_producto), '') AS INTEGER) AS id_producto,
         CAST(NULLIF(trim(stock_disponible), '') AS DECIMAL(38,9)) AS stock_disponible,
         CAST(NULLIF(trim(stock_minimo), '') AS DECIMAL(38,9)) AS stock_minimo,
         CAST(NULLIF(trim(stock_maximo), '') AS DECIMAL(38,9)) AS stock_maximo,
         NULLIF(trim(lote), '') AS lote,
         CAST(NULLIF(trim(fecha_vencimiento), '') AS DATE) AS fecha_vencimiento
  FROM stock_snapshots),
inv AS (
  SELECT s.fecha_corte, s.id_sucursal, b.nombre AS sucursal, s.id_producto, p.nombre AS producto, s.lote,
         s.stock_disponible, s.stock_minimo, s.stock_maximo, s.fecha_vencimiento,
         s.fecha_vencimiento < s.fecha_corte AS expired,
         CAST(date_diff('day', s.fecha_corte, s.fecha_vencimiento) AS INTEGER) AS days_to_expiry
  FROM s
  LEFT JOIN branches b ON b.id_sucursal = s.id_sucursal
  LEFT JOIN retail_products p ON p.id_producto = s.id_producto)
