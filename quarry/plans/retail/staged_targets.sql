SELECT CASE WHEN regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(trim(periodo) || '-01' AS DATE) END AS periodo,
       CAST(NULLIF(trim(id_sucursal), '') AS INTEGER) AS id_sucursal,
       CAST(NULLIF(trim(meta_ventas), '') AS DECIMAL(38,9)) AS meta_ventas,
       CAST(NULLIF(trim(meta_unidades), '') AS DECIMAL(38,9)) AS meta_unidades
FROM sales_targets
