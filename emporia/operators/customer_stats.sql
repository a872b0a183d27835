-- Per non-deleted customer: orders of any status, total spent and last order time.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spent, max(created_at) AS last_order_at
      FROM o GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email,
       CAST(coalesce(g.n, 0) AS BIGINT) AS orders_count,
       CAST(coalesce(g.spent, 0) AS DECIMAL(18,2)) AS total_spent, g.last_order_at
FROM c LEFT JOIN g ON g.customer_id = c.customer_id
WHERE NOT c.is_deleted ORDER BY c.customer_id
