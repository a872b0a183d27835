-- Accounts whose email an earlier or undeleted account has, with the rows that carried their id.
WITH c AS (
  SELECT DISTINCT customer_id, is_deleted, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS mail FROM customers),
k AS (SELECT customer_id, first_value(customer_id) OVER (PARTITION BY mail ORDER BY is_deleted, customer_id) AS kept_id FROM c WHERE mail <> '')
SELECT customer_id, kept_id,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses) t WHERE t.customer_id = k.customer_id) AS addresses,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) t WHERE t.customer_id = k.customer_id) AS orders,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews) t WHERE t.customer_id = k.customer_id) AS reviews,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wishlists) t WHERE t.customer_id = k.customer_id) AS wishlists
FROM k WHERE customer_id <> kept_id
