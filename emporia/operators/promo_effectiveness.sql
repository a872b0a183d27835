-- Per promo: counted orders, buyers, revenue, line revenue and orders outside its dates.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')),
i AS (SELECT DISTINCT * FROM order_items),
lr AS (SELECT order_id, sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS line_rev
       FROM i WHERE unit_price IS NOT NULL GROUP BY order_id),
g AS (
  SELECT o.promo_id, count(*) AS orders_count, count(DISTINCT o.customer_id) AS customers,
         sum(o.total_amount) AS revenue, sum(lr.line_rev) AS line_revenue,
         count(*) FILTER (WHERE CAST(timezone('UTC', o.created_at) AS DATE) < p.valid_from
                             OR CAST(timezone('UTC', o.created_at) AS DATE) > p.valid_until) AS out_of_window
  FROM o JOIN promo_codes p ON p.promo_id = o.promo_id
  LEFT JOIN lr ON lr.order_id = o.order_id
  GROUP BY o.promo_id)
SELECT p.promo_id, p.code, CAST(coalesce(g.orders_count, 0) AS BIGINT) AS orders_count,
       CAST(coalesce(g.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(g.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(g.line_revenue, 0) AS DECIMAL(18,2)) AS line_revenue,
       CAST(coalesce(g.out_of_window, 0) AS BIGINT) AS out_of_window
FROM promo_codes p LEFT JOIN g ON g.promo_id = p.promo_id ORDER BY p.promo_id
