-- Totals per reported row against totals per reported invoice.
WITH numbered AS (
    SELECT vendor, currency, coalesce(amount, 0) AS amount,
           row_number() OVER (PARTITION BY inv_id) AS nth
    FROM {{reported_issues}}
)
SELECT
    vendor, currency, count(*) AS row_count, count(*) FILTER (nth = 1) AS invoice_count,
    count(*) FILTER (nth = 2) AS multiplied_invoices,
    sum(amount)::DECIMAL(19, 4) AS row_amount,
    (sum(amount) FILTER (nth = 1))::DECIMAL(19, 4) AS invoice_amount,
    (row_amount - invoice_amount)::DECIMAL(19, 4) AS overstated_amount
FROM numbered GROUP BY vendor, currency
