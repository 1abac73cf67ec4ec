-- Each user's bucket and arm. A digest modulo 4 is its last hexadecimal digit modulo 4.
WITH users AS (
    SELECT user_id, ('0x' || right(md5(user_id || '-exp_mess_1'), 1))::INT % 4 AS bucket, count(*) AS row_count
    FROM feed_actions
    WHERE user_id IS NOT NULL
    GROUP BY 1
)
SELECT user_id, bucket, if(bucket = 1, 0, bucket) AS arm, row_count FROM users
