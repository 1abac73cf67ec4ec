-- The first delivery of each feed event.
SELECT *, count(*) OVER (PARTITION BY user_id, post_id, action_name, event_time) AS copies
FROM feed_actions
QUALIFY row_number() OVER (
    PARTITION BY user_id, post_id, action_name, event_time ORDER BY loaded_at, os NULLS LAST
) = 1
