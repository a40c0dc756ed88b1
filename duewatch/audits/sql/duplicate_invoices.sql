-- All but the first-due invoice of each charge and number.
SELECT
    inv_id, first_value(inv_id) OVER (bill ORDER BY due_ts NULLS LAST, inv_id) AS original_inv_id,
    vendor, currency, amount, clean_key, status, count(*) OVER bill AS group_size
FROM {{comparable_invoices}}
WINDOW bill AS (PARTITION BY vendor, currency, amount, clean_key)
QUALIFY inv_id <> original_inv_id
