WITH f AS (SELECT l.id_detalle, l.id_producto, l.subtotal, o.id_cliente, o.id_sucursal
           FROM order_lines l JOIN retail_orders o ON o.id_venta = l.id_venta),
c AS (SELECT id_cliente AS k, count(*) AS n FROM shoppers GROUP BY 1),
p AS (SELECT id_producto AS k, count(*) AS n FROM retail_products GROUP BY 1),
b AS (SELECT id_sucursal AS k, count(*) AS n FROM branches GROUP BY 1),
fc AS (SELECT f.subtotal, coalesce(c.n, 0) AS m FROM f LEFT JOIN c ON c.k = f.id_cliente),
fp AS (SELECT f.subtotal, coalesce(p.n, 0) AS m FROM f LEFT JOIN p ON p.k = f.id_producto),
fb AS (SELECT f.subtotal, coalesce(b.n, 0) AS m FROM f LEFT JOIN b ON b.k = f.id_sucursal)
SELECT 'customer' AS dimension, (SELECT count(*) FROM c WHERE n > 1) AS duplicate_keys,
       count(*) FILTER (WHERE m = 0) AS unmatched_lines, count(*) FILTER (WHERE m > 1) AS multi_matched_lines,
       count(*) = sum(greatest(m, 1)) AND sum(subtotal) = sum(subtotal * greatest(m, 1)) AS totals_equal FROM fc
UNION ALL
SELECT 'product', (SELECT count(*) FROM p WHERE n > 1), count(*) FILTER (WHERE m = 0), count(*) FILTER (WHERE m > 1),
       count(*) = sum(greatest(m, 1)) AND sum(subtotal) = sum(subtotal * greatest(m, 1)) FROM fp
UNION ALL
SELECT 'branch', (SELECT count(*) FROM b WHERE n > 1), count(*) FILTER (WHERE m = 0), count(*) FILTER (WHERE m > 1),
       count(*) = sum(greatest(m, 1)) AND sum(subtotal) = sum(subtotal * greatest(m, 1)) FROM fb
