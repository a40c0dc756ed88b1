-- The issues of three weekly runs, with when they were seen and when they cleared.
WITH seen AS (
    SELECT DATE '2024-01-18' AS run_date, * FROM {{classified_issues before 2024-01-18}}
    UNION ALL SELECT DATE '2024-01-25', * FROM {{classified_issues before 2024-01-25}}
    UNION ALL SELECT DATE '2024-02-01', * FROM {{classified_issues before 2024-02-01}}
)
SELECT
    inv_id, issue_category, min(run_date) AS first_seen, max(run_date) AS last_seen,
    count(DISTINCT run_date)::INT AS runs_seen,
    CASE WHEN last_seen < DATE '2024-02-01' THEN last_seen + 7 END AS cleared_on
FROM seen GROUP BY inv_id, issue_category
