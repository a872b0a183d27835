-- Orders whose status is outside the seven allowed values, compared exactly.
SELECT DISTINCT 'shop_orders' AS table_name, 'domain:status' AS rule, CAST(order_id AS VARCHAR) AS key
FROM shop_orders
WHERE status IS NOT NULL
  AND status NOT IN ('new', 'confirmed', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
