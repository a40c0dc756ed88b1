-- The five largest forwarded overdue invoices per carrier and currency.
SELECT
    vendor, currency,
    (row_number() OVER (peers ORDER BY amount DESC, due_ts, inv_id))::INT AS position,
    inv_id, amount, ({{run_date}} - due_ts::DATE)::INT AS days_past_due,
    amount::DOUBLE / (sum(amount) OVER peers)::DOUBLE AS share
FROM {{forwarded_overdue_invoices}}
WHERE amount > 0
WINDOW peers AS (PARTITION BY vendor, currency)
QUALIFY position <= 5
