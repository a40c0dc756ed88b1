-- The latest request of each overdue invoice.
SELECT r.* EXCLUDE (msg_id), vendor, due_ts, inv_key, amount, currency
FROM {{latest_requests}} r JOIN {{overdue_invoices}} USING (inv_id)
