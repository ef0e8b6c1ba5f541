-- Tag table after replacing loyalty, order_daypart and recency with order-behaviour tags as of 2020-04-30.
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
),
summary_apr AS (
    SELECT user_id,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           max(final_total_amount) AS max_amount,
           count(*) AS total_order_count,
           CAST(sum(CAST(final_total_amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS m,
           CAST(DATE '2020-04-30' - min(order_date) AS INTEGER) AS first_order_diff,
           CAST(DATE '2020-04-30' - max(order_date) AS INTEGER) AS last_order_diff
    FROM valid_orders
    GROUP BY user_id
),
counts AS (
    SELECT user_id,
           count(*) FILTER (WHERE finish_time_hour BETWEEN 8 AND 11) AS c1,
           count(*) FILTER (WHERE finish_time_hour BETWEEN 12 AND 17) AS c2,
           count(*) FILTER (WHERE finish_time_hour BETWEEN 18 AND 23) AS c3,
           count(*) FILTER (WHERE finish_time_hour BETWEEN 1 AND 7) AS c4
    FROM valid_orders WHERE finish_time_hour BETWEEN 0 AND 23 GROUP BY user_id
),
parts AS (
    SELECT user_id, 1 AS code, c1 AS n FROM counts UNION ALL
    SELECT user_id, 2, c2 FROM counts UNION ALL
    SELECT user_id, 3, c3 FROM counts UNION ALL
    SELECT user_id, 4, c4 FROM counts
),
coded AS (
    SELECT user_id, 'loyalty' AS fam, CASE WHEN first_order_date = last_order_date OR last_order_diff >= 20 THEN 1 ELSE 2 END AS rule
    FROM summary_apr
    UNION ALL
    SELECT DISTINCT user_id, 'order_daypart', CASE WHEN n >= 2 THEN code ELSE 0 END FROM parts WHERE n > 0
    UNION ALL
    SELECT user_id, 'rfm', CASE WHEN total >= 9 THEN 1 WHEN total >= 5 THEN 2 WHEN total IS NOT NULL THEN 3 END FROM scored
)
SELECT DISTINCT c.user_id, c.fam AS tag_family, d.tag_name AS tag_value
FROM coded c JOIN tag_dict d ON d.tag_name_cn = c.fam AND d.tag_rule = c.rule
