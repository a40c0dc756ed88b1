-- Messages more than 48 hours older than one loaded before them.
WITH dated AS (
    SELECT feed, msg_id, min(file_ts) AS file_ts FROM {{feed_messages}}
    WHERE msg_id IS NOT NULL AND file_ts IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    max(file_ts) OVER (
        PARTITION BY feed ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_earlier_ts,
    date_diff('microsecond', file_ts, newest_earlier_ts) / 3.6e9 AS hours_late
FROM dated
QUALIFY newest_earlier_ts > file_ts + INTERVAL 48 HOURS
