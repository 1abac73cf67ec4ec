-- Senders and messages per hour and operating system.
SELECT date_trunc('hour', event_time) AS hour_start, os,
       count(DISTINCT user_id) AS senders, count(user_id) AS sent, count(receiver_id) AS received
FROM message_actions
GROUP BY 1, 2
