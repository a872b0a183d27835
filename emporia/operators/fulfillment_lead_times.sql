-- Monthly mean hours to ship and deliver for delivered orders, with clock-skewed ones counted.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE status = 'delivered' AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL),
x AS (SELECT *, (shipped_at < created_at OR delivered_at < shipped_at) AS skewed FROM o)
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE NOT skewed) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE skewed) AS BIGINT) AS skewed_orders,
       avg((epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE NOT skewed) AS avg_hours_to_ship,
       avg((epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE NOT skewed) AS avg_hours_to_deliver
FROM x GROUP BY 1 ORDER BY 1
