-- Monthly counted revenue and orders with growth against the previous month present.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
m AS (
  SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
         CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders_count
  FROM o WHERE status NOT IN ('cancelled', 'refunded') GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM m),
x AS (SELECT *, CAST((revenue - prev_revenue) * 100 AS HUGEINT) AS a, CAST(prev_revenue * 100 AS HUGEINT) AS b FROM l)
SELECT month, revenue, CAST(orders_count AS BIGINT) AS orders_count, CAST(prev_revenue AS DECIMAL(18,2)) AS prev_revenue,
       CASE WHEN prev_revenue > 0 THEN CAST(CAST(sign(a) * ((2 * abs(a) * 1000 + b) // (2 * b)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS growth_pct
FROM x ORDER BY month
