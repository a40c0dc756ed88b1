-- The amount owed per month and currency, from opening to closing balance.
WITH logged AS (
    SELECT
        inv_id, changed_ts, change_id, currency, amount, lower(rtrim(log.status)) AS state,
        (state IN ('open', 'hold'))::INT AS owed
    FROM status_change log JOIN invoice USING (inv_id)
    WHERE changed_ts IS NOT NULL AND state IN ('open', 'hold', 'closed', 'void')
), steps AS (
    SELECT
        *, date_trunc('month', changed_ts) AS moved_in,
        owed - lag(owed, 1, 0) OVER in_order AS step, sum(owed) OVER in_order = 1 AS is_first
    FROM logged WINDOW in_order AS (PARTITION BY inv_id ORDER BY changed_ts, change_id)
), calendar AS (
    SELECT DISTINCT
        (date_trunc('month', {{run_date}}) - to_months(back::INT))::DATE AS month, currency
    FROM invoice, range(13) AS months(back)
)
SELECT
    month, calendar.currency,
    coalesce(sum(step * amount) FILTER (moved_in < month), 0)::DECIMAL(19, 4) AS opening,
    coalesce(sum(amount) FILTER (moved_in = month AND step = 1 AND is_first), 0)::DECIMAL(19, 4)
        AS received,
    coalesce(sum(amount) FILTER (moved_in = month AND step = 1 AND NOT is_first), 0)::DECIMAL(19, 4)
        AS reopened,
    coalesce(sum(amount) FILTER (moved_in = month AND step = -1 AND state = 'closed'), 0)
        ::DECIMAL(19, 4) AS closed,
    coalesce(sum(amount) FILTER (moved_in = month AND step = -1 AND state = 'void'), 0)
        ::DECIMAL(19, 4) AS voided,
    coalesce(sum(step * amount), 0)::DECIMAL(19, 4) AS closing,
    coalesce(sum(step), 0)::BIGINT AS closing_count
FROM calendar LEFT JOIN steps
    ON steps.currency IS NOT DISTINCT FROM calendar.currency AND moved_in <= month
GROUP BY month, calendar.currency
