-- The forwarded invoices with the times of their first request and first payment.
SELECT
    *,
    (SELECT min(file_ts) FROM close_confirmation c WHERE c.inv_id = invoice.inv_id) AS paid_ts
FROM invoice
JOIN (SELECT inv_id, min(file_ts) AS sent_ts FROM payment_request GROUP BY inv_id) USING (inv_id)
WHERE sent_ts IS NOT NULL
