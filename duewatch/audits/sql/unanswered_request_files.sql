-- Old request files in which fewer than half of the invoices were answered within 120 hours.
WITH contents AS (
    SELECT DISTINCT file_name, inv_id, min(file_ts) OVER (PARTITION BY file_name) AS file_ts
    FROM payment_request WHERE file_name IS NOT NULL AND inv_id IS NOT NULL AND file_ts IS NOT NULL
)
SELECT
    c.file_name, c.file_ts, count(DISTINCT c.inv_id) AS invoice_count,
    count(DISTINCT a.inv_id) AS answered_count
FROM contents c
LEFT JOIN post_confirmation a
    ON a.inv_id = c.inv_id AND a.file_ts BETWEEN c.file_ts AND c.file_ts + INTERVAL 120 HOURS
WHERE c.file_ts::DATE < {{run_date}} - 5
GROUP BY ALL
HAVING answered_count < invoice_count / 2
