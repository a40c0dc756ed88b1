-- Open amounts spread over company codes, worked out in whole ten-thousandths.
WITH weights AS (
    SELECT inv_id, coalesce(company_code, '') AS company_code, count(DISTINCT fb_id) AS bill_count
    FROM {{accounting_paths}} WHERE is_complete GROUP BY ALL
), shares AS (
    SELECT
        inv_id, coalesce(company_code, '') AS company_code, currency,
        coalesce(bill_count, 0) AS bill_count, (amount * 10000)::HUGEINT AS whole,
        coalesce(whole * bill_count // sum(bill_count) OVER (PARTITION BY inv_id), 0) AS share
    FROM invoice LEFT JOIN weights USING (inv_id)
    WHERE lower(rtrim(status, ' ')) = 'open' AND amount IS NOT NULL
)
SELECT
    inv_id, company_code, currency, bill_count,
    ((share + if(company_code = min(company_code) OVER w, whole - sum(share) OVER w, 0))
        ::DECIMAL(19, 0) * 0.0001)::DECIMAL(19, 4) AS allocated_amount
FROM shares
WINDOW w AS (PARTITION BY inv_id)
