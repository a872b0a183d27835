-- One review per (product, customer): the earliest, ties by the smallest review id.
SELECT review_id, product_id, customer_id, rating, comment, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, customer_id ORDER BY created_at, review_id) AS k FROM reviews
) WHERE k = 1 ORDER BY review_id
