-- Runs of review entries with the same owner.
WITH entries AS (
    SELECT inv_id, lower(rtrim(issue_category, ' ')) AS category, reviewed_on,
           min(lower(rtrim(owner_override, ' '))) AS owner
    FROM overrides
    WHERE inv_id IS NOT NULL AND issue_category IS NOT NULL AND reviewed_on IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY inv_id, category ORDER BY reviewed_on)
        - row_number() OVER (PARTITION BY inv_id, category, owner ORDER BY reviewed_on) AS period
    FROM entries
)
SELECT
    inv_id, category, min(reviewed_on) AS valid_from,
    lead(valid_from) OVER (PARTITION BY inv_id, category ORDER BY valid_from) AS valid_to,
    owner, count(*) AS entry_count
FROM numbered GROUP BY inv_id, category, owner, period
