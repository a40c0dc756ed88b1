-- Each later file of a control number, with its overlap with the first.
WITH deliveries AS (
    SELECT feed, control_number, file_name, min(msg_id) AS first_msg_id,
           list_distinct(list(inv_id)) AS invoices
    FROM {{numbered_messages}} WHERE file_name IS NOT NULL AND msg_id IS NOT NULL GROUP BY ALL
)
SELECT
    feed, control_number, file_name, first_value(file_name) OVER loading AS original_file_name,
    len(invoices) AS invoice_count,
    len(list_intersect(invoices, first_value(invoices) OVER loading)) AS shared_invoices
FROM deliveries
WINDOW loading AS (PARTITION BY feed, control_number ORDER BY first_msg_id, file_name)
QUALIFY file_name <> original_file_name
