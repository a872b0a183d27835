-- Quartiles of the prices in force at each month's end, per direct category.
WITH u AS (
  SELECT DISTINCT p.product_id, u.changed_at, 1 AS kind, u.update_id AS id, u.new_price, p.price
  FROM price_updates u JOIN products p USING (product_id) WHERE u.new_price IS NOT NULL),
chained AS (SELECT *, lag(new_price, 1, price) OVER (PARTITION BY product_id ORDER BY changed_at, id) AS old_price FROM u),
log AS (
  SELECT DISTINCT product_id, changed_at, 0 AS kind, id, old_price, new_price FROM price_history
  UNION ALL SELECT product_id, changed_at, kind, id, old_price, new_price FROM chained WHERE old_price IS DISTINCT FROM new_price),
months AS (SELECT CAST(unnest(generate_series(DATE '2021-06-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
priced AS (
  SELECT p.category_id, m.month, coalesce(
    (SELECT arg_max(new_price, (changed_at, kind, id)) FROM log l WHERE l.product_id = p.product_id AND l.changed_at < m.month + INTERVAL 1 MONTH),
    (SELECT first(old_price ORDER BY changed_at, kind, id) FROM log l WHERE l.product_id = p.product_id), p.price) AS price
  FROM products p JOIN months m ON p.created_at < m.month + INTERVAL 1 MONTH)
SELECT category_id, month, count(*) AS products, quantile_disc(price, 0.25) AS p25, quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.75) AS p75
FROM priced GROUP BY category_id, month
