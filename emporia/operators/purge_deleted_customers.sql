-- Rows removed or nulled by hard-deleting soft-deleted customers without orders.
WITH t AS (SELECT DISTINCT customer_id FROM customers WHERE is_deleted
           AND customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)),
gone AS (SELECT address_id FROM addresses WHERE customer_id IN (SELECT customer_id FROM t))
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_removed, CAST(0 AS BIGINT) AS rows_nulled
FROM customers WHERE customer_id IN (SELECT customer_id FROM t)
UNION ALL
SELECT 'addresses', count(*), 0 FROM addresses WHERE customer_id IN (SELECT customer_id FROM t)
UNION ALL
SELECT 'reviews', count(*), 0 FROM reviews WHERE customer_id IN (SELECT customer_id FROM t)
UNION ALL
SELECT 'wishlists', count(*), 0 FROM wishlists WHERE customer_id IN (SELECT customer_id FROM t)
UNION ALL
SELECT 'shop_orders', 0, count(*) FROM shop_orders WHERE address_id IN (SELECT address_id FROM gone)
