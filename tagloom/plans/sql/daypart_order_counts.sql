-- Orders per buyer in each day part, over distinct valid orders with an hour 0-23.
WITH valid_orders AS (
    SELECT DISTINCT order_sk, order_id, user_id, final_total_amount, finish_time, finish_time_hour,
           CAST(try_strptime(finish_time, '%Y-%m-%d') AS DATE) AS order_date
    FROM shop_orders
    WHERE regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(finish_time, 1, 4) <> '0000'
      AND try_strptime(finish_time, '%Y-%m-%d') IS NOT NULL
)
SELECT user_id,
       count(*) FILTER (WHERE finish_time_hour BETWEEN 8 AND 11) AS forenoon,
       count(*) FILTER (WHERE finish_time_hour BETWEEN 12 AND 17) AS afternoon,
       count(*) FILTER (WHERE finish_time_hour BETWEEN 18 AND 23) AS night,
       count(*) FILTER (WHERE finish_time_hour BETWEEN 1 AND 7) AS early_morning
FROM valid_orders
WHERE finish_time_hour BETWEEN 0 AND 23
GROUP BY user_id
