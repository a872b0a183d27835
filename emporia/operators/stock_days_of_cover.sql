-- Units sold per active product in the 90 days before 2025-01-01 UTC and days of stock left.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE status NOT IN ('cancelled', 'refunded')
             AND created_at >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
i AS (SELECT DISTINCT * FROM order_items),
u AS (SELECT i.product_id, sum(i.quantity) AS units FROM i JOIN o ON o.order_id = i.order_id GROUP BY i.product_id)
SELECT p.product_id, p.stock_qty, CAST(coalesce(u.units, 0) AS BIGINT) AS units_90d,
       CASE WHEN coalesce(u.units, 0) > 0 THEN CAST(CAST(sign(p.stock_qty) * ((2 * abs(CAST(p.stock_qty AS HUGEINT)) * 900 + u.units) // (2 * u.units)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) END AS days_of_cover
FROM products p LEFT JOIN u ON u.product_id = p.product_id
WHERE p.is_active ORDER BY p.product_id
