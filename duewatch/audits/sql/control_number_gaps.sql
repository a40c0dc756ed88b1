-- The runs of control numbers missing between two that occur.
SELECT
    feed, control_number + 1 AS gap_start, lead(control_number) OVER upward - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_count,
    max(file_ts) AS before_ts, lead(min(file_ts)) OVER upward AS after_ts
FROM {{numbered_messages}}
GROUP BY feed, control_number
WINDOW upward AS (PARTITION BY feed ORDER BY control_number)
QUALIFY missing_count > 0
