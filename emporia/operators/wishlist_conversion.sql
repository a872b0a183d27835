-- Share of wishlist entries later bought in a counted order, per UTC month added.
WITH e AS (SELECT customer_id, product_id, min(added_at) AS added_at FROM wishlists GROUP BY 1, 2),
o AS (SELECT DISTINCT * FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')),
i AS (SELECT DISTINCT * FROM order_items),
b AS (SELECT o.customer_id, i.product_id, max(o.created_at) AS last_buy
      FROM i JOIN o ON o.order_id = i.order_id GROUP BY 1, 2),
g AS (
  SELECT CAST(date_trunc('month', timezone('UTC', e.added_at)) AS DATE) AS month, count(*) AS entries,
         count(*) FILTER (WHERE b.last_buy >= e.added_at) AS converted
  FROM e LEFT JOIN b ON b.customer_id = e.customer_id AND b.product_id = e.product_id GROUP BY 1)
SELECT month, CAST(entries AS BIGINT) AS entries, CAST(converted AS BIGINT) AS converted,
       CAST(CAST((2 * converted * 10000 + entries) // (2 * entries) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS conversion_pct
FROM g ORDER BY month
