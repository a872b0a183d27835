-- Updates whose price differs from the price in force before them, per product in time order.
WITH u AS (SELECT DISTINCT u.* FROM price_updates u JOIN products p ON p.product_id = u.product_id
           WHERE u.new_price IS NOT NULL),
l AS (SELECT u.*, lag(u.new_price) OVER (PARTITION BY u.product_id ORDER BY u.changed_at, u.update_id) AS prev FROM u)
SELECT l.update_id, l.product_id, coalesce(l.prev, p.price) AS old_price, l.new_price, l.changed_at
FROM l JOIN products p ON p.product_id = l.product_id
WHERE l.new_price IS DISTINCT FROM coalesce(l.prev, p.price)
ORDER BY l.update_id
