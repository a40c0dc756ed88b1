-- The issues that the reports show, without their accounting attributes.
SELECT * FROM {{due_issues}} WHERE days_since_forwarded > 5
