WITH bought AS (SELECT DISTINCT id_venta, id_producto FROM order_lines),
n AS (SELECT count(DISTINCT id_venta)::DOUBLE AS n FROM order_lines),
one AS (SELECT id_producto, count(*) AS s FROM bought GROUP BY 1),
two AS (SELECT x.id_producto AS id_a, y.id_producto AS id_b, count(*) AS s
        FROM bought x JOIN bought y ON x.id_venta = y.id_venta AND x.id_producto < y.id_producto GROUP BY 1, 2)
SELECT id_a, id_b, a.s AS sales_a, b.s AS sales_b, two.s AS sales_both, two.s / n AS support, two.s::DOUBLE / a.s AS confidence_ab,
       two.s::DOUBLE / b.s AS confidence_ba, two.s * n / (a.s::DOUBLE * b.s) AS lift
FROM two JOIN one a ON a.id_producto = id_a JOIN one b ON b.id_producto = id_b CROSS JOIN n
