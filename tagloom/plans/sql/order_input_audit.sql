-- Raw order rows by data problem; repeats count each time except in repeated_rows.
WITH flags AS (
    SELECT o.*,
           NOT coalesce(regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND substr(finish_time, 1, 4) <> '0000'
                        AND try_strptime(finish_time, '%Y-%m-%d') IS NOT NULL, FALSE) AS bad_time,
           CAST(try_strptime(finish_time, '%Y-%m-%d') AS DATE) AS d
    FROM shop_orders o
),
known AS (SELECT DISTINCT user_id FROM shop_users)
SELECT * FROM (VALUES
    ('total_rows', (SELECT count(*) FROM shop_orders)),
    ('repeated_rows', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))),
    ('bad_finish_time', (SELECT count(*) FROM flags WHERE bad_time)),
    ('null_amount', (SELECT count(*) FROM shop_orders WHERE final_total_amount IS NULL)),
    ('negative_amount', (SELECT count(*) FROM shop_orders WHERE final_total_amount < 0)),
    ('bad_hour', (SELECT count(*) FROM shop_orders WHERE finish_time_hour IS NULL OR finish_time_hour NOT BETWEEN 0 AND 23)),
    ('after_as_of', (SELECT count(*) FROM flags WHERE NOT bad_time AND d > DATE '2020-05-30')),
    ('unknown_user', (SELECT count(*) FROM shop_orders WHERE user_id NOT IN (SELECT user_id FROM known)))
) AS t(check_name, row_count)
