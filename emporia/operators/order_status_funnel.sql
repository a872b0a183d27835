-- Orders per UTC month and stored status with each status's share of the month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
g AS (SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, status, count(*) AS orders
      FROM o GROUP BY 1, 2),
x AS (SELECT *, sum(orders) OVER (PARTITION BY month) AS n FROM g)
SELECT month, status, CAST(orders AS BIGINT) AS orders,
       CAST(CAST((2 * orders * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS share_pct
FROM x ORDER BY month, status
