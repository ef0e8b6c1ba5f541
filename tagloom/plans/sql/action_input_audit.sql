-- Raw behaviour rows by data problem; repeats count each time except in repeated_rows.
WITH f AS (
    SELECT a.*,
           coalesce(regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND substr(time, 1, 4) <> '0000'
                    AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE) AS good_time,
           try_strptime(time, '%Y-%m-%d %H:%M:%S') AS ts
    FROM user_actions a
),
pairs AS (SELECT DISTINCT item_id, cate FROM goods)
SELECT * FROM (VALUES
    ('total_rows', (SELECT count(*) FROM user_actions)),
    ('repeated_rows', (SELECT count(*) FROM user_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions))),
    ('null_user', (SELECT count(*) FROM user_actions WHERE user_id IS NULL)),
    ('bad_time', (SELECT count(*) FROM f WHERE NOT good_time)),
    ('bad_action', (SELECT count(*) FROM user_actions WHERE action_type IS NULL OR action_type NOT IN (SELECT action_id FROM action_dim))),
    ('unknown_user', (SELECT count(*) FROM user_actions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL))),
    ('unknown_item', (SELECT count(*) FROM user_actions WHERE item_id NOT IN (SELECT item_id FROM goods WHERE item_id IS NOT NULL))),
    ('cate_mismatch', (SELECT count(*) FROM user_actions a
                       WHERE a.item_id IN (SELECT item_id FROM goods WHERE item_id IS NOT NULL)
                         AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.item_id = a.item_id AND p.cate = a.cate))),
    ('late_rows', (SELECT count(*) FROM f WHERE good_time AND epoch_us(arrived_at) - epoch_us(CAST(ts AS TIMESTAMPTZ)) > 3600000000))
) AS t(check_name, row_count)
