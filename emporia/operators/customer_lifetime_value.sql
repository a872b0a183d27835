-- Per customer: counted spend, orders, span in days and average order value.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')),
c AS (SELECT DISTINCT customer_id FROM customers),
g AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spent,
             min(created_at) AS first_order_at, max(created_at) AS last_order_at
      FROM o GROUP BY customer_id),
x AS (SELECT c.customer_id, g.*, CAST(g.spent * 100 AS HUGEINT) AS a FROM c LEFT JOIN g ON g.customer_id = c.customer_id)
SELECT customer_id, CAST(coalesce(n, 0) AS BIGINT) AS orders_count,
       CAST(coalesce(spent, 0) AS DECIMAL(18,2)) AS total_spent,
       CASE WHEN n > 0 THEN CAST(CAST(sign(a) * ((2 * abs(a) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value,
       first_order_at, last_order_at,
       CAST(CAST(timezone('UTC', last_order_at) AS DATE) - CAST(timezone('UTC', first_order_at) AS DATE) AS INTEGER) AS active_days
FROM x ORDER BY customer_id
