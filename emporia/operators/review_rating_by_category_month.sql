-- Monthly review count, mean rating and low-rating share per direct product category.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE rating BETWEEN 1 AND 5)
SELECT p.category_id, CAST(date_trunc('month', timezone('UTC', r.created_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reviews, CAST(avg(r.rating) AS DOUBLE) AS avg_rating,
       CAST(count(*) FILTER (WHERE r.rating <= 2) AS DOUBLE) / count(*) AS low_share
FROM r JOIN products p ON p.product_id = r.product_id
GROUP BY 1, 2 ORDER BY 1, 2
