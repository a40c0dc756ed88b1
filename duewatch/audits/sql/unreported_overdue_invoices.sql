-- The overdue invoices that are not reported, with the first step that lacks them.
WITH due AS {{due_issues}}
SELECT
    inv_id,
    CASE
        WHEN inv_id NOT IN (SELECT inv_id FROM {{past_due_requests}}) THEN 'never_forwarded'
        WHEN inv_id NOT IN (SELECT inv_id FROM due) THEN 'grace'
        WHEN inv_id NOT IN (SELECT inv_id FROM due WHERE days_since_forwarded IS NOT NULL)
            THEN 'undated_request'
        ELSE 'recently_forwarded'
    END AS reason,
    vendor, currency, amount, ({{run_date}} - due_ts::DATE)::INT AS days_past_due
FROM {{overdue_invoices}}
WHERE inv_id NOT IN (SELECT inv_id FROM due WHERE days_since_forwarded > 5)
