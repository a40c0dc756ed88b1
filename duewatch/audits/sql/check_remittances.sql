-- The total of each check, and its parts on open and on unknown invoices.
SELECT
    check_num, paid_currency, count(DISTINCT p.inv_id) AS invoice_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(19, 4) AS paid_total,
    coalesce(sum(paid_amount) FILTER (lower(rtrim(status, ' ')) = 'open'), 0)::DECIMAL(19, 4)
        AS open_total,
    coalesce(sum(paid_amount) FILTER (i.inv_id IS NULL), 0)::DECIMAL(19, 4) AS unknown_total,
    min(file_ts) AS first_ts, max(file_ts) AS last_ts
FROM {{latest_payments}} p LEFT JOIN invoice i ON i.inv_id = p.inv_id
WHERE check_num IS NOT NULL
GROUP BY ALL
