-- Overdue invoices with an old first request and a recent latest one.
WITH history AS (
    SELECT inv_id, min(file_ts)::DATE AS first_forwarded, count(DISTINCT msg_id) AS request_count
    FROM payment_request WHERE msg_id IS NOT NULL GROUP BY inv_id
), latest AS (
    SELECT inv_id, min(file_ts)::DATE AS last_forwarded FROM {{latest_requests}} GROUP BY inv_id
)
SELECT
    inv_id, vendor, currency, amount, first_forwarded, last_forwarded, request_count,
    ({{run_date}} - first_forwarded)::INT AS days_waiting
FROM {{overdue_invoices}} JOIN history USING (inv_id) JOIN latest USING (inv_id)
WHERE first_forwarded < {{run_date}} - 5 AND last_forwarded >= {{run_date}} - 5
