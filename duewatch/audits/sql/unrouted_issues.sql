-- Reported issues without a worklist or a category.
SELECT
    inv_id,
    CASE WHEN issue_owner IS NULL THEN 'no_owner'
        WHEN issue_owner NOT IN ('Customer', 'Provider') THEN 'other_owner'
        WHEN issue_category IS NULL THEN 'no_category' END AS reason,
    vendor, currency, amount, days_past_due, issue_category, issue_owner, reviewed_by,
    count(*) AS row_count
FROM {{reported_issues}} WHERE reason IS NOT NULL GROUP BY ALL
