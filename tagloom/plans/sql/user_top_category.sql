-- Most-bought categories per user from distinct order lines, ties kept.
WITH c AS (
    SELECT user_id, category_id, count(*) AS line_count
    FROM (SELECT DISTINCT * FROM order_lines) WHERE category_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, category_id, line_count FROM (
    SELECT *, max(line_count) OVER (PARTITION BY user_id) AS best FROM c
) WHERE line_count = best
