-- Each request's promo code matched exactly, and whether it is valid on the request's UTC date.
SELECT r.request_id, p.promo_id, p.discount_pct,
       coalesce(p.promo_id IS NOT NULL
                AND CAST(timezone('UTC', r.requested_at) AS DATE) BETWEEN p.valid_from AND p.valid_until
                AND (p.max_uses IS NULL OR p.times_used < p.max_uses), false) AS is_valid
FROM order_requests r LEFT JOIN promo_codes p ON p.code = r.promo_code
WHERE r.promo_code IS NOT NULL ORDER BY r.request_id
