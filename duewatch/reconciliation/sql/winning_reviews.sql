-- Each invoice's newest review among those about a category that it is in.
SELECT DISTINCT ON (inv_id) *
FROM overrides o
SEMI JOIN {{classified_issues}} i
    ON i.inv_id = o.inv_id AND lower(i.issue_category) = lower(rtrim(o.issue_category, ' '))
ORDER BY inv_id, reviewed_on DESC NULLS LAST, owner_override NULLS LAST, reviewed_by NULLS LAST,
    review_remarks NULLS LAST, issue_category
