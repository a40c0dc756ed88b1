-- The overdue invoices that have been sent for payment.
SELECT * FROM {{overdue_invoices}}
WHERE inv_id IN (SELECT inv_id FROM payment_request WHERE msg_id IS NOT NULL)
