-- Every row of shop_orders as stored.
SELECT order_sk, order_id, user_id, final_total_amount, finish_time, finish_time_hour FROM shop_orders
