-- Loyalty and order day-part tag rows, named through the tag dictionary's rule codes.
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
loyalty AS (
    SELECT user_id, CASE WHEN first_order_date = last_order_date OR last_order_diff >= 20 THEN 1 ELSE 2 END AS rule
    FROM summary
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
daypart AS (
    SELECT DISTINCT user_id, CASE WHEN n >= 2 THEN code ELSE 0 END AS rule FROM parts WHERE n > 0
)
SELECT DISTINCT l.user_id, 'loyalty' AS tag_family, d.tag_name AS tag_value
FROM loyalty l JOIN tag_dict d ON d.tag_name_cn = 'loyalty' AND d.tag_rule = l.rule
UNION
SELECT DISTINCT p.user_id, 'order_daypart', d.tag_name
FROM daypart p JOIN tag_dict d ON d.tag_name_cn = 'order_daypart' AND d.tag_rule = p.rule
