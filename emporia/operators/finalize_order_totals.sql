-- Totals recomputed from lines, then discounted by the order's promo, rounded once.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, coalesce(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price), 0) AS line_sum FROM i GROUP BY order_id),
b AS (SELECT o.order_id, o.promo_id, CAST(coalesce(s.line_sum, o.total_amount) AS DECIMAL(18,2)) AS base
      FROM o LEFT JOIN s ON s.order_id = o.order_id)
SELECT b.order_id,
       CAST(CASE WHEN p.promo_id IS NULL THEN b.base
                 ELSE round(b.base * (100 - p.discount_pct) * 0.01, 2) END AS DECIMAL(18,2)) AS total_amount
FROM b LEFT JOIN promo_codes p ON p.promo_id = b.promo_id ORDER BY b.order_id
