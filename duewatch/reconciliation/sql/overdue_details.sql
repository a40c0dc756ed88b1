-- The detail rows behind all reports.
SELECT
    vendor, issue_category, issue_owner, issue_details, days_past_due, days_since_forwarded, inv_id,
    inv_key, amount, currency, forwarded_inv_id, payment_state, due_date, forwarded_date,
    forwarded_info, post_received, post_date, post_action, post_info, close_received, check_num,
    close_date, close_info, business_unit, company_code, account_number, vendor_number, booking_key,
    review_remarks, reviewed_by, reviewed_on
FROM {{due_issues}} JOIN {{accounting_attributes}} USING (inv_id)
