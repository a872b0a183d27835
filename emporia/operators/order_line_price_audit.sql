-- Order lines whose paid price differs from the list price in force when the order was placed.
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items WHERE unit_price IS NOT NULL),
u AS (SELECT DISTINCT u.* FROM price_updates u JOIN products p ON p.product_id = u.product_id
      WHERE u.new_price IS NOT NULL),
l AS (SELECT i.item_id, i.order_id, i.product_id, i.unit_price, o.created_at, p.price
      FROM i JOIN o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id),
m AS (SELECT l.item_id, arg_max(u.new_price, (u.changed_at, u.update_id)) AS asof
      FROM l JOIN u ON u.product_id = l.product_id AND u.changed_at <= l.created_at GROUP BY l.item_id),
a AS (SELECT l.*, coalesce(m.asof, l.price) AS list_price FROM l LEFT JOIN m ON m.item_id = l.item_id)
SELECT item_id, order_id, product_id, unit_price, list_price, CAST(unit_price - list_price AS DECIMAL(11,2)) AS diff
FROM a WHERE unit_price <> list_price ORDER BY item_id
