-- Requests failing a stateless check, with the first failing reason.
WITH r AS (SELECT * FROM order_requests),
lines AS (
  SELECT r.request_id, u.pos AS line_no, r.product_ids[u.pos] AS product_id, r.quantities[u.pos] AS quantity
  FROM r, LATERAL (SELECT unnest(range(1, len(r.product_ids) + 1)) AS pos) u
  WHERE r.product_ids IS NOT NULL AND r.quantities IS NOT NULL AND len(r.product_ids) > 0
    AND len(r.product_ids) = len(r.quantities)),
bad AS (
  SELECT l.request_id, l.line_no,
         CASE WHEN p.product_id IS NULL OR NOT p.is_active THEN 'product_unavailable'
              WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'invalid_quantity' END AS reason
  FROM lines l LEFT JOIN products p ON p.product_id = l.product_id),
first_bad AS (
  SELECT request_id, arg_min(reason, line_no) AS reason FROM bad WHERE reason IS NOT NULL GROUP BY request_id),
checked AS (
  SELECT r.request_id,
    CASE WHEN r.product_ids IS NOT NULL AND r.quantities IS NOT NULL AND len(r.product_ids) > 0
              AND len(r.quantities) > 0 AND len(r.product_ids) <> len(r.quantities) THEN 'length_mismatch'
         WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
         WHEN r.address_id IS NOT NULL AND r.address_id NOT IN (SELECT address_id FROM addresses WHERE address_id IS NOT NULL) THEN 'unknown_address'
         WHEN r.product_ids IS NULL OR r.quantities IS NULL OR len(r.product_ids) = 0 OR len(r.quantities) = 0 THEN 'empty_order'
         ELSE f.reason END AS reason
  FROM r LEFT JOIN first_bad f ON f.request_id = r.request_id)
SELECT request_id, reason FROM checked WHERE reason IS NOT NULL ORDER BY request_id
