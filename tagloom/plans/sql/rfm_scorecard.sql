-- Per buyer r, f, m, their 1-5 scores and the weighted total (0.6 R + 0.3 F + 0.1 M).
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
),
scores AS (
    SELECT user_id, last_order_diff AS r, total_order_count AS f, m,
           CASE WHEN last_order_diff <= 0 THEN NULL WHEN last_order_diff <= 3 THEN 5 WHEN last_order_diff <= 6 THEN 4
                WHEN last_order_diff <= 9 THEN 3 WHEN last_order_diff <= 15 THEN 2 ELSE 1 END AS r_score,
           CASE WHEN total_order_count >= 100 THEN 5 WHEN total_order_count >= 80 THEN 4
                WHEN total_order_count >= 50 THEN 3 WHEN total_order_count >= 20 THEN 2 ELSE 1 END AS f_score,
           CASE WHEN m IS NULL THEN 1 WHEN m >= 10000 THEN 5 WHEN m >= 8000 THEN 4
                WHEN m >= 5000 THEN 3 WHEN m >= 2000 THEN 2 ELSE 1 END AS m_score
    FROM summary
),
scored AS (
    SELECT *, CAST((6 * r_score + 3 * f_score + m_score) AS DOUBLE) / 10 AS total FROM scores
)
SELECT user_id, r, f, m, r_score, f_score, m_score, total FROM scored
