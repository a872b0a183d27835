-- Each product's price after merging the feed: the last update's by time, then update id.
WITH u AS (SELECT DISTINCT u.* FROM price_updates u JOIN products p ON p.product_id = u.product_id
           WHERE u.new_price IS NOT NULL),
last AS (SELECT product_id, arg_max(new_price, (changed_at, update_id)) AS price FROM u GROUP BY product_id)
SELECT p.product_id, coalesce(last.price, p.price) AS price
FROM products p LEFT JOIN last ON last.product_id = p.product_id ORDER BY p.product_id
