-- Daily users of one service who never use the other.
WITH exclusive AS (
    SELECT event_time::DATE AS day, 'feed_only' AS audience, user_id
    FROM feed_actions ANTI JOIN message_actions USING (user_id)
    UNION ALL
    SELECT event_time::DATE, 'messages_only', user_id
    FROM message_actions ANTI JOIN feed_actions USING (user_id)
)
SELECT day, audience, count(DISTINCT user_id) AS user_count
FROM exclusive
WHERE user_id IS NOT NULL AND day BETWEEN DATE '2025-03-05' AND DATE '2025-03-11'
GROUP BY 1, 2
