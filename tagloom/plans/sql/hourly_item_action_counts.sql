-- Valid behaviour rows per hour, item and action, repeats counted each time (nothing dropped).
WITH valid AS (
    SELECT * FROM user_actions
    WHERE user_id IS NOT NULL
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND substr(time, 1, 4) <> '0000'
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND action_type IN (SELECT action_id FROM action_dim)
)
SELECT date_trunc('hour', try_strptime(time, '%Y-%m-%d %H:%M:%S')) AS window_start, item_id, action_type, count(*) AS n
FROM valid GROUP BY 1, 2, 3
