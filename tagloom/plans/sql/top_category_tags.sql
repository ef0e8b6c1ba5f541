-- Favourite category per user by follows, orders, clicks, repeat orders and views of 2020-05-24..30.
WITH acts AS (
    SELECT DISTINCT user_id, item_id, time, action_type, cate, brand, arrived_at FROM user_actions
    WHERE user_id IS NOT NULL
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND substr(time, 1, 4) <> '0000'
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
dated AS (SELECT *, CAST(substr(time, 1, 10) AS DATE) AS d FROM acts),
rebuy_cats AS (SELECT user_id, cate FROM dated WHERE action_type = 4 GROUP BY 1, 2 HAVING count(DISTINCT d) >= 2),
fam AS (
    SELECT user_id, 'fav_cate_follow' AS f, cate FROM dated WHERE action_type = 5
    UNION ALL SELECT user_id, 'fav_cate_order', cate FROM dated WHERE action_type = 4
    UNION ALL SELECT user_id, 'fav_cate_click', cate FROM dated WHERE action_type = 6
    UNION ALL SELECT d.user_id, 'fav_cate_rebuy', d.cate FROM dated d JOIN rebuy_cats r USING (user_id, cate) WHERE d.action_type = 4
    UNION ALL SELECT user_id, 'fav_cate_view_7d', cate FROM dated WHERE action_type = 1 AND d BETWEEN DATE '2020-05-24' AND DATE '2020-05-30'
),
c AS (SELECT user_id, f, cate, count(*) AS n FROM fam WHERE cate IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, f ORDER BY n DESC, cate ASC) AS rk FROM c)
SELECT user_id, f AS tag_family, CAST(cate AS VARCHAR) AS tag_value FROM r WHERE rk = 1
