-- Active products on no order line at all.
SELECT p.product_id, p.name, p.sku, p.price, p.stock_qty
FROM products p
WHERE p.is_active AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
ORDER BY p.created_at, p.product_id
