SELECT s.id_cliente, s.nombre
FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.id_cliente = s.id_cliente)
