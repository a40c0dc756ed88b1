-- The categories under which each invoice is reported, as one text.
SELECT inv_id, string_agg(DISTINCT category, '; ' ORDER BY category) AS categories
FROM (SELECT inv_id, coalesce(issue_category, 'Unclassified') AS category FROM {{reported_issues}})
GROUP BY inv_id
