-- Share of each registration-month cohort ordering in each month offset, all statuses.
WITH o AS (SELECT DISTINCT order_id, customer_id, created_at FROM shop_orders),
c AS (SELECT DISTINCT customer_id, registered_at FROM customers),
j AS (
  SELECT c.customer_id,
         CAST(date_trunc('month', timezone('UTC', c.registered_at)) AS DATE) AS cohort_month,
         CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS order_month
  FROM o JOIN c ON c.customer_id = o.customer_id),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM j GROUP BY 1),
a AS (SELECT cohort_month, order_month, count(DISTINCT customer_id) AS active FROM j GROUP BY 1, 2)
SELECT a.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST((year(a.order_month) * 12 + month(a.order_month)) - (year(a.cohort_month) * 12 + month(a.cohort_month)) AS INTEGER) AS months_since,
       CAST(a.active AS BIGINT) AS active,
       CAST(CAST((2 * a.active * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS retention_pct
FROM a JOIN s ON s.cohort_month = a.cohort_month
ORDER BY 1, 3
