-- Rows and invoices of each log in the live store, and per month in the archive.
WITH last_changes AS (
    SELECT * FROM status_change WHERE changed_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inv_id ORDER BY changed_ts DESC, change_id DESC) = 1
), settled AS (
    SELECT inv_id, date_trunc('month', changed_ts)::DATE AS settled_month
    FROM last_changes JOIN invoice USING (inv_id)
    WHERE changed_ts < date_trunc('month', {{run_date}}) - INTERVAL 3 MONTH
        AND lower(rtrim(last_changes.status)) IN ('closed', 'void')
        AND lower(rtrim(invoice.status)) IN ('closed', 'void')
), logs AS (
    SELECT feed AS table_name, inv_id FROM {{feed_messages}}
    UNION ALL SELECT 'task_error', inv_id FROM task_error
)
SELECT
    table_name, if(settled_month IS NULL, 'live', 'archive') AS store, settled_month,
    count(*) AS row_count, count(DISTINCT inv_id) AS invoice_count
FROM logs LEFT JOIN settled USING (inv_id) GROUP BY ALL
