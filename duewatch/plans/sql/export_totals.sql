-- Control totals of the worklists per owner and carrier.
SELECT
    owner, vendor AS scac, count(*) AS row_count, count(DISTINCT inv_id) AS invoice_count,
    sum(amount)::DECIMAL(19, 4) AS amount,
    sum(length(concat(issue_details, review_remarks)))::BIGINT AS text_length
FROM {{worklists}} WHERE NOT is_placeholder GROUP BY ALL
