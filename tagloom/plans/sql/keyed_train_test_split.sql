-- 80/20 split of users keyed on md5('11:' || user_id).
SELECT user_id, CASE WHEN ('0x' || substr(md5('11:' || user_id), 1, 8))::UBIGINT % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT user_id FROM shop_users)
