-- Counted line revenue per brand and UTC month with its share of the month.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
l AS (
  SELECT CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS month,
         b.brand_id, coalesce(b.name, 'unbranded') AS brand,
         CAST(i.quantity AS DECIMAL(18,0)) * i.unit_price AS rev, i.quantity
  FROM i JOIN o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN brands b ON b.brand_id = p.brand_id
  WHERE o.status NOT IN ('cancelled', 'refunded') AND i.unit_price IS NOT NULL),
g AS (SELECT month, brand_id, brand, CAST(sum(rev) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM l GROUP BY 1, 2, 3),
x AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS a, CAST(sum(revenue) OVER (PARTITION BY month) * 100 AS HUGEINT) AS b FROM g)
SELECT month, brand_id, brand, revenue, units,
       CASE WHEN b = 0 THEN NULL ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END AS share_pct
FROM x ORDER BY month, brand_id
