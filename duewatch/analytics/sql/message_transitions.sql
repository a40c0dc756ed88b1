-- Neighbouring events of an invoice, by their two steps.
WITH events AS (
    SELECT DISTINCT inv_id, msg_id, file_ts, CASE
        WHEN feed = 'payment_request' THEN 'request'
        WHEN feed = 'close_confirmation' THEN 'close'
        WHEN result IN ('accept', 'reject') THEN result
        ELSE 'other'
    END AS step
    FROM {{dated_messages}}
), pairs AS (
    SELECT inv_id, step AS from_step, lead(step) OVER timeline AS to_step,
           date_diff('microsecond', file_ts, lead(file_ts) OVER timeline) / 3.6e9 AS hours
    FROM events
    WINDOW timeline AS (
        PARTITION BY inv_id ORDER BY
            file_ts, list_position(['request', 'reject', 'other', 'accept', 'close'], step), msg_id
    )
)
SELECT
    from_step, to_step, count(*) AS transition_count, count(DISTINCT inv_id) AS invoice_count,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM pairs WHERE to_step IS NOT NULL GROUP BY ALL
