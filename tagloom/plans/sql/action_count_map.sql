-- Per (user, item) map of action id to count.
WITH valid_actions AS (
    SELECT DISTINCT user_id, item_id, time, action_type, cate, brand, arrived_at
    FROM user_actions
    WHERE user_id IS NOT NULL
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND substr(time, 1, 4) <> '0000'
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND action_type IN (SELECT action_id FROM action_dim)
),
rollup AS (
    SELECT user_id, item_id, action_type AS action_id, count(*) AS n,
           CAST(max(try_strptime(time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS last_action_date
    FROM valid_actions GROUP BY 1, 2, 3
)
SELECT user_id, item_id, map_from_entries(list(struct_pack(k := action_id, v := n))) AS tags FROM rollup GROUP BY 1, 2
