-- Items whose latest add to cart is later than every removal and order of the same user.
WITH timed AS (
    SELECT user_id, item_id, action_type, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS moment
    FROM user_actions
    WHERE user_id IS NOT NULL
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND substr(time, 1, 4) <> '0000'
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT user_id, item_id, max(moment) AS last_cart_time
FROM timed AS added
WHERE action_type = 2
  AND NOT EXISTS (
      SELECT 1 FROM timed AS later
      WHERE later.user_id = added.user_id AND later.item_id = added.item_id AND later.action_type IN (3, 4) AND later.moment >= added.moment
  )
GROUP BY user_id, item_id
