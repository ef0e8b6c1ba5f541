-- Each distinct valid behaviour row once, with its event time (UTC) and event date.
WITH valid AS (
    SELECT * FROM user_actions
    WHERE user_id IS NOT NULL
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND substr(time, 1, 4) <> '0000'
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND action_type IN (SELECT action_id FROM action_dim)
)
SELECT DISTINCT user_id, item_id, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS event_time,
       CAST(substr(time, 1, 10) AS DATE) AS event_date, action_type, cate, brand, arrived_at
FROM valid
