-- Reported rows by carrier, currency, category and owner.
SELECT
    vendor AS scac, currency, issue_category, min(issue_owner) AS issue_owner,
    count(*) AS invoice_cnt, sum(amount)::DECIMAL(19, 4) AS invoice_amt
FROM {{reported_issues}}
GROUP BY vendor, currency, issue_category, lower(rtrim(issue_owner, ' '))
