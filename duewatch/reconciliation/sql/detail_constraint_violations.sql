-- The missing and over-long texts in the detail rows.
WITH cells AS (
    SELECT id, column_name, length(value) AS length
    FROM (SELECT inv_id AS id, COLUMNS(*)::VARCHAR FROM {{overdue_details}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    id AS inv_id, column_name, if(length IS NULL, 'null', 'too_long') AS rule,
    count(*) AS row_count, max(length)::INT AS max_length
FROM cells
WHERE length IS NULL AND column_name IN ('vendor', 'inv_id', 'forwarded_inv_id')
    OR length > CASE
        WHEN column_name IN ('inv_id', 'forwarded_inv_id') THEN 23
        WHEN column_name IN ('inv_key', 'currency', 'post_received') THEN 50
        WHEN column_name IN ('check_num', 'business_unit', 'booking_key') THEN 100
        WHEN column_name IN ('company_code', 'account_number', 'vendor_number', 'reviewed_by')
            THEN 255
        WHEN column_name IN ('issue_details', 'review_remarks') THEN 500
        ELSE 250
    END
GROUP BY ALL
