-- Both services' daily figures side by side.
WITH feed AS (
    SELECT event_time::DATE AS day,
           count(*) FILTER (action_name = 'view') AS views,
           count(*) FILTER (action_name = 'like') AS likes,
           count(DISTINCT user_id) AS feed_users,
           count(DISTINCT user_id) FILTER (event_time = first_time) AS new_feed_users
    FROM (SELECT *, min(event_time) OVER (PARTITION BY user_id) AS first_time FROM feed_actions)
    GROUP BY 1
), messages AS (
    SELECT event_time::DATE AS day, count(user_id) AS sent, count(receiver_id) AS received,
           count(DISTINCT user_id) AS senders
    FROM message_actions
    GROUP BY 1
)
SELECT * FROM feed FULL JOIN messages USING (day)
