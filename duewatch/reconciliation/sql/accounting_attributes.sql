-- The attributes of each invoice's first complete path, or '' without one.
WITH chosen AS (
    SELECT DISTINCT ON (inv_id) * FROM {{accounting_paths}} WHERE is_complete
    ORDER BY inv_id, copy_id, fb_id, company_code NULLS LAST, booking_tag NULLS LAST
)
SELECT
    inv_id,
    if(booking_tag ILIKE '%accept|%', regexp_replace(booking_tag, 'accept\|', '', 'gi'), '')
        AS booking_key,
    if(is_complete, business_unit, '') AS business_unit,
    coalesce(COLUMNS(['account_number', 'vendor_number', 'company_code']), '')
FROM invoice LEFT JOIN chosen USING (inv_id)
