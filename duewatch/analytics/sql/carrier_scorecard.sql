-- Re-sends, rejects and payments of each carrier's forwarded invoices.
SELECT
    vendor, count(*) AS invoice_count,
    count(*) FILTER (inv_id IN (
        SELECT inv_id FROM payment_request WHERE file_ts IS NOT NULL
        GROUP BY inv_id HAVING count(DISTINCT msg_id) > 1
    )) AS resent_count,
    count(*) FILTER (inv_id IN (
        SELECT inv_id FROM post_confirmation
        WHERE file_ts IS NOT NULL AND lower(rtrim(result_type, ' ')) = 'reject'
    )) AS rejected_count,
    count(paid_ts) AS paid_count,
    avg((paid_ts < due_ts::DATE + 1)::INT) AS on_time_rate,
    quantile_cont(paid_ts::DATE - sent_ts::DATE, 0.5) AS median_days_to_pay
FROM {{milestones}} GROUP BY vendor
