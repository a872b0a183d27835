-- One wishlist row per (customer, product) with its earliest time.
SELECT customer_id, product_id, min(added_at) AS added_at FROM wishlists GROUP BY 1, 2 ORDER BY 1, 2
