-- New order ids above the largest stored one, in request order, without gaps.
SELECT request_id,
       CAST((SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS order_id
FROM order_requests ORDER BY request_id
