-- The ids with at least 1% of a table's rows.
SELECT
    source, inv_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS total_rows
FROM (
    SELECT feed AS source, inv_id FROM {{feed_messages}}
    UNION ALL SELECT 'payer_detail', inv_id FROM payer_detail
)
WHERE inv_id IS NOT NULL
GROUP BY source, inv_id
QUALIFY 100 * estimated_rows >= total_rows
