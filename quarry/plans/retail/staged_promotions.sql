SELECT CAST(NULLIF(trim(id_promocion), '') AS BIGINT) AS id_promocion,
       NULLIF(trim(nombre), '') AS nombre,
       CAST(NULLIF(trim(fecha_inicio), '') AS DATE) AS fecha_inicio,
       CAST(NULLIF(trim(fecha_fin), '') AS DATE) AS fecha_fin,
       CAST(NULLIF(trim(id_categoria), '') AS INTEGER) AS id_categoria,
       CAST(NULLIF(trim(porcentaje_descuento), '') AS DECIMAL(38,9)) AS porcentaje_descuento
FROM promotions
