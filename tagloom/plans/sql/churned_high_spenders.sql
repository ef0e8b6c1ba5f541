-- High spenders (m >= 400) whose loyalty is churned, with m and the last order date.
WITH valid_orders AS (
    SELECT DISTINCT order_sk, order_id, user_id, final_total_amount, finish_time, finish_time_hour,
           CAST(try_strptime(finish_time, '%Y-%m-%d') AS DATE) AS order_date
    FROM shop_orders
    WHERE regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(finish_time, 1, 4) <> '0000'
      AND try_strptime(finish_time, '%Y-%m-%d') IS NOT NULL
),
summary AS (
    SELECT user_id,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           max(final_total_amount) AS max_amount,
           count(*) AS total_order_count,
           CAST(sum(CAST(final_total_amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS m,
           CAST(DATE '2020-05-30' - min(order_date) AS INTEGER) AS first_order_diff,
           CAST(DATE '2020-05-30' - max(order_date) AS INTEGER) AS last_order_diff
    FROM valid_orders
    GROUP BY user_id
)
SELECT user_id, m, last_order_date
FROM summary
WHERE m >= 400 AND (first_order_date = last_order_date OR last_order_diff >= 20)
