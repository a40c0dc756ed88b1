-- Open amounts in age buckets.
WITH aged AS (
    SELECT
        vendor, currency, coalesce(amount, 0) AS amount, {{run_date}} - due_ts::DATE AS age,
        EXISTS (FROM payment_request r WHERE r.inv_id = i.inv_id AND msg_id IS NOT NULL)
            AS forwarded
    FROM invoice i WHERE lower(rtrim(status, ' ')) = 'open'
)
SELECT
    vendor, currency, forwarded, count(*) AS invoice_count,
    sum(if(age < 1, amount, 0))::DECIMAL(19, 4) AS not_due,
    sum(if(age > 0 AND age < 31, amount, 0))::DECIMAL(19, 4) AS days_1_30,
    sum(if(age > 30 AND age < 61, amount, 0))::DECIMAL(19, 4) AS days_31_60,
    sum(if(age > 60 AND age < 91, amount, 0))::DECIMAL(19, 4) AS days_61_90,
    sum(if(age > 90, amount, 0))::DECIMAL(19, 4) AS over_90,
    sum(if(age IS NULL, amount, 0))::DECIMAL(19, 4) AS undated
FROM aged GROUP BY ALL
