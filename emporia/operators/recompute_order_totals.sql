-- Each order's total as the sum of its priced line revenue; orders without lines keep theirs.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, coalesce(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price), 0) AS line_sum FROM i GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(s.line_sum, o.total_amount) AS DECIMAL(18,2)) AS total_amount
FROM o LEFT JOIN s ON s.order_id = o.order_id ORDER BY o.order_id
