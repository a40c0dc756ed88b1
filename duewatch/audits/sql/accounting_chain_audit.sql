-- How far each invoice's paths get, and whether the complete ones agree.
WITH counted AS (
    SELECT
        inv_id, count(inv_nid) AS surrogates, count(copy_id) AS copies,
        bool_or(has_line) AS has_line, count(fb_id) AS bills,
        count(DISTINCT fb_id) FILTER (is_complete) AS bill_count,
        count(DISTINCT [company_code, business_unit]) FILTER (is_complete) AS variant_count
    FROM {{accounting_paths}} GROUP BY inv_id
)
SELECT
    inv_id,
    CASE
        WHEN surrogates = 0 THEN 'no_surrogate'
        WHEN copies = 0 THEN 'no_payment_copy'
        WHEN NOT has_line THEN 'no_payer_line'
        WHEN bills = 0 THEN 'no_freight_bill'
        WHEN bill_count = 0 THEN 'no_cost_element'
        WHEN variant_count > 1 THEN 'ambiguous'
        ELSE 'ok'
    END AS verdict,
    bill_count, variant_count
FROM counted
