-- The reviewed issues that are out of grace.
SELECT * EXCLUDE (result_type) FROM {{reviewed_issues}}
WHERE days_past_due >= 2 OR issue_category IS NULL OR issue_category NOT IN {{grace_categories}}
