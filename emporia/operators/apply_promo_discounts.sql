-- Stored totals with the order's promo percentage taken off, rounded once.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT o.order_id,
       CAST(CASE WHEN p.promo_id IS NULL THEN o.total_amount
                 ELSE round(CAST(o.total_amount AS DECIMAL(18,2)) * (100 - p.discount_pct) * 0.01, 2) END AS DECIMAL(18,2)) AS total_amount
FROM o LEFT JOIN promo_codes p ON p.promo_id = o.promo_id ORDER BY o.order_id
