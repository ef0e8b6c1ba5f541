-- Time-decayed preference straight from the behaviour log: max of tf x idf x n x weight x exp(-0.125 d).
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
),
counts AS (SELECT user_id, item_id, action_id, n, last_action_date FROM rollup),
idf AS (
    SELECT a.action_id, a.action_weight,
           CASE WHEN d.df > 0 THEN ln((SELECT sum(n) FROM counts) / d.df) ELSE 0 END AS idf
    FROM action_dim a LEFT JOIN (SELECT action_id, sum(n) AS df FROM counts GROUP BY 1) d USING (action_id)
),
w AS (
    SELECT c.user_id, c.item_id,
           c.n / sum(c.n) OVER (PARTITION BY c.user_id, c.item_id) * i.idf * c.n * i.action_weight
             * exp(-0.125 * (DATE '2020-05-30' - c.last_action_date)) AS weight
    FROM counts c JOIN idf i USING (action_id)
)
SELECT user_id, item_id, max(weight) AS preference FROM w GROUP BY 1, 2
