-- Distinct actions with user and goods attributes, missing goods attributes as 0, purchase label.
SELECT a.user_id, a.item_id, a.action_type, u.gender, u.age, u.user_lv_cd,
       CAST(coalesce(g.item_sk, 0) AS BIGINT) AS item_sk, coalesce(g.a1, 0) AS a1, coalesce(g.a2, 0) AS a2, coalesce(g.a3, 0) AS a3,
       a.cate, a.brand, CASE WHEN a.action_type = 4 THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT * FROM user_actions) a
LEFT JOIN shop_users u ON u.user_id = a.user_id
LEFT JOIN goods g ON g.item_id = a.item_id AND g.cate = a.cate AND g.brand = a.brand
