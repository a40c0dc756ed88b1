-- What each pair of thresholds would report.
SELECT
    grace_days, min_age_days, currency, count(*) AS row_count,
    sum(coalesce(amount, 0))::DECIMAL(19, 4) AS amount
FROM (
    SELECT *, unnest([0, 5, 10, 30]) AS min_age_days
    FROM (SELECT *, unnest([0, 2, 7]) AS grace_days FROM {{classified_issues}})
)
WHERE days_since_forwarded > min_age_days
    AND (days_past_due < grace_days AND issue_category IN {{grace_categories}}) IS NOT TRUE
GROUP BY ALL
