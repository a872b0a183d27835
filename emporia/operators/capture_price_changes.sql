-- Products whose price after the merge differs from the stored one.
WITH u AS (SELECT DISTINCT u.* FROM price_updates u JOIN products p ON p.product_id = u.product_id
           WHERE u.new_price IS NOT NULL),
last AS (SELECT product_id, arg_max(new_price, (changed_at, update_id)) AS price FROM u GROUP BY product_id),
after AS (SELECT p.product_id, coalesce(last.price, p.price) AS price FROM products p LEFT JOIN last ON last.product_id = p.product_id)
SELECT p.product_id, p.price AS old_price, a.price AS new_price
FROM products p JOIN after a ON a.product_id = p.product_id
WHERE p.price IS DISTINCT FROM a.price ORDER BY p.product_id
