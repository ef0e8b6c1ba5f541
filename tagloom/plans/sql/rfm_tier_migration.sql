-- Customers by their value tiers on 2020-04-30 and 2020-05-30, counting on each date the orders up to it.
WITH dates AS (
    SELECT * FROM (VALUES (DATE '2020-04-30', 'from'), (DATE '2020-05-30', 'to')) AS d(as_of, side)
),
valid_orders AS (
    SELECT DISTINCT order_sk, order_id, user_id, final_total_amount, finish_time, finish_time_hour,
           CAST(try_strptime(finish_time, '%Y-%m-%d') AS DATE) AS order_date
    FROM shop_orders
    WHERE regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(finish_time, 1, 4) <> '0000'
      AND try_strptime(finish_time, '%Y-%m-%d') IS NOT NULL
),
summary AS (
    SELECT side, user_id, CAST(as_of - max(order_date) AS INTEGER) AS r, count(*) AS f,
           sum(CAST(final_total_amount AS DECIMAL(18, 2))) AS m
    FROM valid_orders JOIN dates ON order_date <= as_of
    GROUP BY side, as_of, user_id
),
totals AS (
    SELECT side, user_id,
           6 * CASE WHEN r <= 0 THEN NULL WHEN r <= 3 THEN 5 WHEN r <= 6 THEN 4 WHEN r <= 9 THEN 3 WHEN r <= 15 THEN 2 ELSE 1 END
         + 3 * CASE WHEN f >= 100 THEN 5 WHEN f >= 80 THEN 4 WHEN f >= 50 THEN 3 WHEN f >= 20 THEN 2 ELSE 1 END
         + CASE WHEN m IS NULL THEN 1 WHEN m >= 10000 THEN 5 WHEN m >= 8000 THEN 4 WHEN m >= 5000 THEN 3 WHEN m >= 2000 THEN 2 ELSE 1 END AS tenths
    FROM summary
),
tiers AS (
    SELECT side, user_id,
           CASE WHEN tenths IS NULL THEN 'none' WHEN tenths >= 30 THEN 'key_value' WHEN tenths >= 20 THEN 'key_retain' ELSE 'general_value' END AS tier
    FROM totals
)
SELECT coalesce(earlier.tier, 'none') AS from_tier, later.tier AS to_tier, count(*) AS users
FROM (SELECT * FROM tiers WHERE side = 'to') AS later
LEFT JOIN (SELECT * FROM tiers WHERE side = 'from') AS earlier USING (user_id)
GROUP BY 1, 2
