-- Active products that sell out sooner than their restock takes, at the pace of the last 90 days.
WITH sold AS (
  SELECT i.product_id, sum(i.quantity) AS units
  FROM (SELECT DISTINCT * FROM order_items) i SEMI JOIN (
    SELECT order_id FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded')
      AND created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') o USING (order_id)
  GROUP BY ALL)
SELECT p.category_id, p.product_id, p.stock_qty, CAST(units AS BIGINT) AS units_90d,
       CAST(CAST(sign(stock_qty) * ((2 * abs(CAST(stock_qty AS HUGEINT)) * 900 + units) // (2 * units)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS days_of_cover,
       lead_days
FROM products p JOIN sold USING (product_id) JOIN (SELECT DISTINCT * FROM restock_terms) t USING (product_id)
WHERE is_active AND units > 0 AND CAST(stock_qty AS HUGEINT) * 90 < lead_days * units
