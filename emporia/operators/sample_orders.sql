-- Distinct orders whose hash draw of '42:shop_orders:<order_id>' falls below 0.1.
SELECT DISTINCT * FROM shop_orders
WHERE CAST(('0x' || substr(md5('42:shop_orders:' || CAST(order_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
ORDER BY order_id
