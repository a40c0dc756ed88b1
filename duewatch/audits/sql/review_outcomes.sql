-- Each person's distinct reviews by outcome.
WITH issues AS {{classified_issues}},
judged AS (
    SELECT *, 'applied' AS outcome FROM {{winning_reviews}}
    UNION ALL
    SELECT *, CASE
        WHEN NOT EXISTS (FROM issues i WHERE i.inv_id = r.inv_id) THEN 'no_issue'
        WHEN NOT EXISTS (
            FROM issues i WHERE i.inv_id = r.inv_id
                AND lower(i.issue_category) = lower(rtrim(r.issue_category, ' '))
        ) THEN 'stale'
        ELSE 'superseded'
    END
    FROM (FROM overrides EXCEPT FROM {{winning_reviews}}) r
)
SELECT
    lower(rtrim(reviewed_by, ' ')) AS reviewer, outcome, count(*) AS review_count,
    max(reviewed_on) AS last_reviewed_on
FROM judged GROUP BY ALL
