-- The latest payment per check of each forwarded overdue invoice, with the errors of its file.
SELECT DISTINCT
    inv_id, amount, check_num, file_name, file_ts, isa, paid_amount, paid_currency, error_message
FROM {{latest_payments}}
JOIN {{forwarded_overdue_invoices}} USING (inv_id)
LEFT JOIN task_error USING (inv_id, file_name)
