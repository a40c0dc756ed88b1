-- Reject reasons and load errors without their numbers, by the invoices that they affect.
WITH failures AS (
    SELECT 'reject' AS source, inv_id, error_message FROM post_confirmation
    WHERE lower(rtrim(result_type, ' ')) = 'reject'
    UNION ALL SELECT 'load', inv_id, error_message FROM task_error
)
SELECT
    source,
    coalesce(trim(regexp_replace(
        regexp_replace(lower(error_message), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'
    ), ' '), '') AS reason,
    count(DISTINCT inv_id) AS invoice_count,
    (rank() OVER (PARTITION BY source ORDER BY invoice_count DESC))::INT AS position,
    invoice_count / sum(invoice_count) OVER (PARTITION BY source) AS share
FROM failures WHERE inv_id IS NOT NULL GROUP BY source, reason
