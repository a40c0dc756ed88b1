-- Every feed file with its size, id range and failed invoices.
SELECT
    feed, file_name, min(file_ts) AS file_ts, count(*) AS row_count,
    count(DISTINCT msg_id) AS message_count, count(DISTINCT inv_id) AS invoice_count,
    min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
    count(DISTINCT inv_id) FILTER (failed) AS failed_invoices,
    failed_invoices / nullif(invoice_count, 0) AS failure_rate
FROM {{feed_messages}}
LEFT JOIN (
    SELECT DISTINCT inv_id, file_name, true AS failed
    FROM task_error WHERE error_message IS NOT NULL
) USING (inv_id, file_name)
GROUP BY feed, file_name
