-- Feed events per hour, action and operating system.
SELECT date_trunc('hour', event_time) AS hour_start, action_name, os,
       count(user_id) AS user_events, count(post_id) AS post_events
FROM feed_actions
GROUP BY 1, 2, 3
