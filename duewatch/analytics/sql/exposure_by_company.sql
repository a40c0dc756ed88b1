-- Reported invoices by business unit, with subtotals by company and currency.
SELECT
    CASE grouping(company_code, business_unit) WHEN 0 THEN 'unit' WHEN 1 THEN 'company'
        ELSE 'currency' END AS level,
    currency, company_code, business_unit, count(*) AS invoice_count,
    sum(amount)::DECIMAL(19, 4) AS amount, max(days_past_due) AS max_days_past_due
FROM (SELECT DISTINCT ON (inv_id) * FROM {{overdue_details}} WHERE days_since_forwarded > 5)
GROUP BY currency, ROLLUP (company_code, business_unit)
