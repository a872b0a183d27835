-- Per first-order month: new buyers, repeat buyers and repeats within 90 days.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')),
r AS (SELECT customer_id, created_at,
             row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS k,
             count(*) OVER (PARTITION BY customer_id) AS n
      FROM o),
f AS (SELECT customer_id, created_at AS first_at, n FROM r WHERE k = 1),
s AS (SELECT customer_id, created_at AS second_at FROM r WHERE k = 2),
g AS (
  SELECT CAST(date_trunc('month', timezone('UTC', f.first_at)) AS DATE) AS first_month,
         count(*) AS new_customers, count(*) FILTER (WHERE f.n >= 2) AS repeat_customers,
         count(*) FILTER (WHERE s.second_at <= f.first_at + INTERVAL 90 DAY) AS repeat_90d
  FROM f LEFT JOIN s ON s.customer_id = f.customer_id GROUP BY 1)
SELECT first_month, CAST(new_customers AS BIGINT) AS new_customers,
       CAST(repeat_customers AS BIGINT) AS repeat_customers, CAST(repeat_90d AS BIGINT) AS repeat_90d,
       CAST(CAST((2 * repeat_customers * 1000 + new_customers) // (2 * new_customers) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS repeat_pct
FROM g ORDER BY first_month
