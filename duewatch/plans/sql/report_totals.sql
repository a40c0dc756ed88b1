-- Control totals of the three reports.
SELECT
    'summary' AS report, scac, currency, count(*) AS stored_rows,
    sum(invoice_cnt)::BIGINT AS invoice_count, sum(invoice_amt)::DECIMAL(19, 4) AS amount
FROM {{overdue_summary}} GROUP BY ALL
UNION ALL
SELECT
    lower(owner), vendor, currency, count(*), count(*) FILTER (NOT is_placeholder),
    sum(amount)::DECIMAL(19, 4)
FROM {{worklists}} GROUP BY ALL
