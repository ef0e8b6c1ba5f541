-- Propensity training rows, and those with no missing feature or label.
WITH t AS (
    SELECT u.gender, u.age, u.user_lv_cd, coalesce(g.a1, 0) AS a1, coalesce(g.a2, 0) AS a2, coalesce(g.a3, 0) AS a3,
           a.cate, a.brand, CASE WHEN a.action_type = 4 THEN 1 ELSE 0 END AS label
    FROM (SELECT DISTINCT * FROM user_actions) a
    LEFT JOIN shop_users u ON u.user_id = a.user_id
    LEFT JOIN goods g ON g.item_id = a.item_id AND g.cate = a.cate AND g.brand = a.brand
)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE gender IS NOT NULL AND age IS NOT NULL AND user_lv_cd IS NOT NULL AND a1 IS NOT NULL
                        AND a2 IS NOT NULL AND a3 IS NOT NULL AND cate IS NOT NULL AND brand IS NOT NULL AND label IS NOT NULL) AS complete_rows
FROM t
