SELECT hours.hour::INTEGER AS hour, count(seq) AS order_count
FROM range(24) AS hours (hour)
LEFT JOIN order_history ON hour(order_datetime) = hours.hour
GROUP BY ALL
