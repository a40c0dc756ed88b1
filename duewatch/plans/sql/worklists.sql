-- Both worklists with their owner, placeholders included.
WITH listed AS (
    SELECT
        vendor, currency, issue_category, issue_details, days_past_due, days_since_forwarded,
        forwarded_inv_id, inv_key, business_unit, account_number, vendor_number, company_code,
        amount, strftime(due_date, '%m-%d-%Y') AS due_date,
        strftime(forwarded_date, '%m-%d-%Y') AS forwarded_date, forwarded_info, post_received,
        strftime(post_date, '%m-%d-%Y') AS post_date, post_action, booking_key, post_info,
        close_received, check_num, strftime(close_date, '%m-%d-%Y') AS close_date, close_info,
        inv_id, payment_state, review_remarks, reviewed_by, reviewed_on,
        issue_owner AS owner, false AS is_placeholder
    FROM {{overdue_details}}
    WHERE days_since_forwarded > 5 AND issue_owner IN ('Customer', 'Provider')
)
SELECT * FROM listed
UNION ALL BY NAME
SELECT 'No Records' AS vendor, '' AS forwarded_inv_id, '' AS inv_id, owner, true AS is_placeholder
FROM (VALUES ('Customer'), ('Provider')) AS both_owners(owner) ANTI JOIN listed USING (owner)
