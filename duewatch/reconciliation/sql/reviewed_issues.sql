-- The classified issues with the owner and notes of the winning reviews.
SELECT
    i.* EXCLUDE (issue_owner),
    CASE
        WHEN w.inv_id IS NULL THEN issue_owner
        WHEN lower(rtrim(owner_override, ' ')) = 'customer' THEN 'Customer'
        WHEN lower(rtrim(owner_override, ' ')) = 'provider' THEN 'Provider'
        ELSE owner_override
    END AS issue_owner,
    if(w.inv_id IS NULL, '', review_remarks) AS review_remarks,
    if(w.inv_id IS NULL, '', reviewed_by) AS reviewed_by,
    reviewed_on
FROM {{classified_issues}} i
LEFT JOIN {{winning_reviews}} w
    ON i.inv_id = w.inv_id AND lower(i.issue_category) = lower(rtrim(w.issue_category, ' '))
