-- Day parts in which each user views goods: >= 2 views its part, exactly 1 undetermined.
WITH views AS (
    SELECT DISTINCT user_id, item_id, time, action_type, cate, brand, arrived_at FROM user_actions
    WHERE action_type = 1 AND user_id IS NOT NULL
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND substr(time, 1, 4) <> '0000'
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
parts AS (
    SELECT user_id, CASE WHEN h BETWEEN 8 AND 11 THEN 'forenoon' WHEN h BETWEEN 12 AND 17 THEN 'afternoon'
                         WHEN h BETWEEN 18 AND 23 THEN 'night' WHEN h BETWEEN 1 AND 7 THEN 'early_morning' END AS part
    FROM (SELECT user_id, CAST(substr(time, 12, 2) AS INTEGER) AS h FROM views)
)
SELECT DISTINCT user_id, 'browse_daypart' AS tag_family, CASE WHEN count(*) >= 2 THEN part ELSE 'undetermined' END AS tag_value
FROM parts WHERE part IS NOT NULL GROUP BY user_id, part
