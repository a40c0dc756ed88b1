-- The reconciled rows with the labels and owner of the first rule that they match.
WITH rules(rule, issue_category, payment_state) AS (
    VALUES
        (1, 'No 824A OR 824B Received', 'Forwarded'),
        (2, '824A Received - Reject', 'PostConfirmed-Reject'),
        (3, '824A Accept 824B Not Received', 'PostConfirmed-Accept'),
        (4, '824B Validation Error', 'Payment Confirmed-824B Validation Error'),
        (5, '824B Not Loaded In Provider', 'Payment Confirmed-824B Not Loaded')
), matched AS (
    SELECT *, list_position([
        close_received = 'NO' AND post_received = 'NO',
        close_received = 'NO' AND lower(rtrim(result_type, ' ')) = 'reject',
        close_received = 'NO' AND lower(rtrim(result_type, ' ')) = 'accept',
        close_received = 'YES' AND issue_details IS NOT NULL,
        close_received = 'YES'
    ], true) AS rule
    FROM {{reconciled_stages}}
)
SELECT * EXCLUDE (rule), if(
    rule IN (3, 5)
    OR rule = 4 AND regexp_matches(issue_details, '(?i)^(invoice has multiple states|mismatch)'),
    'Provider', 'Customer'
) AS issue_owner
FROM matched LEFT JOIN rules USING (rule)
