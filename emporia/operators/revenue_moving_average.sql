-- Daily counted order revenue with its mean over the last seven days present.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
  FROM o WHERE status NOT IN ('cancelled', 'refunded') GROUP BY 1),
w AS (
  SELECT day, revenue,
         CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS a,
         count(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n
  FROM d)
SELECT day, revenue,
       CAST(CAST(sign(a) * ((2 * abs(a) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS moving_avg_7d
FROM w ORDER BY day
