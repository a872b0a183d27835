-- Per known customer, counted orders in time order with running spend and change.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')),
c AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers)
SELECT o.customer_id, c.first_name || ' ' || c.last_name AS customer, o.order_id,
       CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.order_id) AS INTEGER) AS order_num,
       o.total_amount,
       CAST(sum(o.total_amount) OVER (PARTITION BY o.customer_id ORDER BY o.created_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total,
       CAST(o.total_amount - lag(o.total_amount) OVER (PARTITION BY o.customer_id ORDER BY o.created_at, o.order_id) AS DECIMAL(13,2)) AS diff_vs_prev
FROM o JOIN c ON c.customer_id = o.customer_id
ORDER BY c.last_name, o.customer_id, order_num
