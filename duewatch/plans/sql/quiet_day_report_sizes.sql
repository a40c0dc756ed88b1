-- The sizes of the three reports on a day long before the first request.
SELECT
    'summary' AS report, 6 AS column_count, count(*) AS stored_rows, 0::BIGINT AS placeholder_rows
FROM {{overdue_summary on 2000-01-01}}
UNION ALL
SELECT lower(owner), 30, count(*), count(*) FILTER (is_placeholder)
FROM {{worklists on 2000-01-01}} GROUP BY owner
