-- One priced line per position of requests with usable arrays; price of active products only.
WITH r AS (
  SELECT * FROM order_requests
  WHERE product_ids IS NOT NULL AND quantities IS NOT NULL AND len(product_ids) > 0
    AND len(product_ids) = len(quantities)),
lines AS (
  SELECT r.request_id, u.pos AS line_no, r.product_ids[u.pos] AS product_id, r.quantities[u.pos] AS quantity
  FROM r, LATERAL (SELECT unnest(range(1, len(r.product_ids) + 1)) AS pos) u)
SELECT l.request_id, CAST(l.line_no AS INTEGER) AS line_no, l.product_id, l.quantity,
       CASE WHEN p.is_active THEN p.price END AS unit_price
FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
ORDER BY l.request_id, l.line_no
