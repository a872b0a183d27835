-- Recency, frequency and spend tiles of counted orders with the segment rule.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')),
per AS (
  SELECT customer_id, DATE '2025-01-01' - CAST(timezone('UTC', max(created_at)) AS DATE) AS recency,
         count(*) AS frequency, sum(total_amount) AS monetary
  FROM o GROUP BY customer_id),
t AS (
  SELECT customer_id,
         ntile(5) OVER (ORDER BY recency DESC, customer_id) AS r,
         ntile(5) OVER (ORDER BY frequency, customer_id) AS f,
         ntile(5) OVER (ORDER BY monetary, customer_id) AS m
  FROM per),
c AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers)
SELECT t.customer_id, c.first_name || ' ' || c.last_name AS customer,
       CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f, CAST(m AS INTEGER) AS m,
       CAST(r + f + m AS INTEGER) AS total,
       CASE WHEN r >= 4 AND f >= 4 THEN 'vip'
            WHEN r >= 4 AND f <= 2 THEN 'promising_new'
            WHEN r <= 2 AND f >= 4 THEN 'lapsing_loyal'
            WHEN r <= 2 AND f <= 2 THEN 'lost'
            ELSE 'average' END AS segment
FROM t JOIN c ON c.customer_id = t.customer_id
ORDER BY total DESC, customer_id
