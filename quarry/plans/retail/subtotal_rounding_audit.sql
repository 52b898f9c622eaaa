WITH r AS (
  SELECT id_detalle, subtotal,
         CAST(round(CAST(cantidad AS DECIMAL(10,0)) * precio_unitario * (1 - descuento), 2) AS DECIMAL(14,2)) AS recomputed_half_up,
         CAST(round_even(CAST(cantidad AS DECIMAL(10,0)) * precio_unitario * (1 - descuento), 2) AS DECIMAL(14,2)) AS recomputed_half_even
  FROM order_lines)
SELECT id_detalle, subtotal, recomputed_half_up, recomputed_half_even,
       subtotal IS DISTINCT FROM recomputed_half_up AS differs_half_up,
       subtotal IS DISTINCT FROM recomputed_half_even AS differs_half_even
FROM r
WHERE subtotal IS DISTINCT FROM recomputed_half_up OR subtotal IS DISTINCT FROM recomputed_half_even
