-- Terms of active products: runs of letters, combining marks and numbers, in lower case.
WITH found AS (
  SELECT product_id, 1 AS in_name, unnest(regexp_extract_all(name, '[\p{L}\p{M}\p{N}]+')) AS word FROM products WHERE is_active
  UNION ALL
  SELECT product_id, 0, unnest(regexp_extract_all(description, '[\p{L}\p{M}\p{N}]+')) FROM products WHERE is_active)
SELECT lower(word) AS term, product_id, CAST(sum(in_name) AS BIGINT) AS name_count, CAST(sum(1 - in_name) AS BIGINT) AS description_count
FROM found GROUP BY ALL
