-- Orders blocking soft-deleted customers and lines blocking inactive products.
SELECT 'customers' AS table_name, c.customer_id AS key, 'shop_orders' AS child_table, count(DISTINCT o.order_id) AS n_rows
FROM (SELECT DISTINCT customer_id FROM customers WHERE is_deleted) c
JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id
UNION ALL
SELECT 'products', p.product_id, 'order_items', count(DISTINCT i.item_id)
FROM (SELECT DISTINCT product_id FROM products WHERE NOT is_active) p
JOIN order_items i ON i.product_id = p.product_id GROUP BY p.product_id
