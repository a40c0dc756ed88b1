-- The summaries of six firsts of a month, each from what was known before that day.
SELECT DATE '2023-09-01' AS run_date, * FROM {{overdue_summary before 2023-09-01}}
UNION ALL SELECT DATE '2023-10-01', * FROM {{overdue_summary before 2023-10-01}}
UNION ALL SELECT DATE '2023-11-01', * FROM {{overdue_summary before 2023-11-01}}
UNION ALL SELECT DATE '2023-12-01', * FROM {{overdue_summary before 2023-12-01}}
UNION ALL SELECT DATE '2024-01-01', * FROM {{overdue_summary before 2024-01-01}}
UNION ALL SELECT DATE '2024-02-01', * FROM {{overdue_summary before 2024-02-01}}
