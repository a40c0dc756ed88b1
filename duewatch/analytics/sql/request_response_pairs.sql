-- Each answer with the last request up to its time.
WITH answers AS (
    SELECT DISTINCT inv_id, msg_id AS post_msg_id, file_ts AS post_ts
    FROM {{dated_messages}} WHERE feed = 'post_confirmation'
), requests AS (
    SELECT inv_id, file_ts AS request_ts, max(msg_id) AS request_msg_id
    FROM {{dated_messages}} WHERE feed = 'payment_request' GROUP BY ALL
)
SELECT
    a.*, request_msg_id, request_ts,
    date_diff('microsecond', request_ts, post_ts) / 3.6e9 AS response_hours
FROM answers a ASOF LEFT JOIN requests r ON a.inv_id = r.inv_id AND post_ts >= request_ts
