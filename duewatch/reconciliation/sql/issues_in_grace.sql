-- The classified issues that the grace period holds back.
SELECT * FROM {{classified_issues}}
WHERE days_past_due < 2 AND issue_category IN {{grace_categories}}
