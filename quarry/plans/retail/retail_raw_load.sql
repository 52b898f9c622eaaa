SELECT 'branches' AS table_name, count(*) AS rows_loaded FROM branches
UNION ALL SELECT 'retail_products', count(*) FROM retail_products
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'retail_orders', count(*) FROM retail_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'stock_snapshots', count(*) FROM stock_snapshots
UNION ALL SELECT 'product_returns', count(*) FROM product_returns
UNION ALL SELECT 'sales_targets', count(*) FROM sales_targets
UNION ALL SELECT 'promotions', count(*) FROM promotions
