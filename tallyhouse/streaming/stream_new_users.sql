-- Users per first day.
SELECT day, count(*) AS new_users
FROM (SELECT min(event_time)::DATE AS day FROM feed_actions WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY 1
