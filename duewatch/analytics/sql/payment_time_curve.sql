-- The Kaplan-Meier curve of each carrier.
WITH waits AS (
    SELECT
        vendor, coalesce(paid_ts < {{run_date}}, false) AS is_paid,
        greatest(if(is_paid, paid_ts::DATE, {{run_date}}) - sent_ts::DATE, 0)::INT AS days
    FROM {{milestones}} WHERE sent_ts < {{run_date}}
), steps AS (
    SELECT
        vendor, days,
        (SELECT count(*) FROM waits o WHERE o.vendor IS NOT DISTINCT FROM w.vendor
            AND o.days >= w.days) AS at_risk,
        count(*) AS paid_count
    FROM waits w WHERE is_paid GROUP BY vendor, days
)
SELECT *, product(1 - paid_count / at_risk) OVER (PARTITION BY vendor ORDER BY days) AS unpaid_share
FROM steps
