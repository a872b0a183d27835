-- Counted revenue, orders and buyers per delivery city, ranked by revenue.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
g AS (
  SELECT a.city, count(*) AS orders_count, count(DISTINCT o.customer_id) AS customers,
         CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS revenue
  FROM o LEFT JOIN addresses a ON a.address_id = o.address_id
  WHERE o.status NOT IN ('cancelled', 'refunded') GROUP BY a.city)
SELECT city, CAST(orders_count AS BIGINT) AS orders_count, CAST(customers AS BIGINT) AS customers, revenue,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM g ORDER BY rank, city
