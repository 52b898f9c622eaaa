SELECT periodo, id_sucursal
FROM sales_targets
WHERE trim(periodo) <> '' AND NOT regexp_full_match(trim(periodo), '[0-9]{4}-(0[1-9]|1[0-2])')
