-- Per-user purchase features: spend, lines, top category (ties to smallest id), bins and category index.
WITH lines AS (SELECT DISTINCT * FROM order_lines),
tot AS (
    SELECT user_id, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_amount, count(*) AS total_order
    FROM lines GROUP BY 1
),
cat AS (SELECT user_id, category_id, count(*) AS n FROM lines WHERE category_id IS NOT NULL GROUP BY 1, 2),
top AS (
    SELECT user_id, category_id AS top_category, n AS top_category_count
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_id) AS rk FROM cat) WHERE rk = 1
),
f AS (
    SELECT u.user_sk, u.user_id, u.gender, t.total_amount, t.total_order, p.top_category, p.top_category_count
    FROM shop_users u JOIN tot t USING (user_id) JOIN top p USING (user_id)
),
idx AS (
    SELECT top_category, CAST(row_number() OVER (ORDER BY count(*) DESC, top_category) - 1 AS INTEGER) AS category_index
    FROM f GROUP BY top_category
)
SELECT f.user_sk, f.user_id, f.gender, f.total_amount, f.total_order, f.top_category, f.top_category_count,
       CASE WHEN total_amount < 100 THEN 0 WHEN total_amount < 200 THEN 1 WHEN total_amount < 500 THEN 2
            WHEN total_amount < 1000 THEN 3 WHEN total_amount < 2000 THEN 4 WHEN total_amount < 5000 THEN 5
            WHEN total_amount IS NOT NULL THEN 6 END AS amount_bin,
       CASE WHEN total_order < 10 THEN 0 WHEN total_order < 20 THEN 1 WHEN total_order < 30 THEN 2
            WHEN total_order < 40 THEN 3 ELSE 4 END AS order_bin,
       idx.category_index
FROM f JOIN idx USING (top_category)
