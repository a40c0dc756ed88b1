-- The backlog at the start of each day, by testing every invoice on every day.
SELECT
    backlog_date, currency, count(*) AS invoice_count,
    sum(coalesce(amount, 0))::DECIMAL(19, 4) AS amount
FROM (SELECT *, {{run_date}} - unnest(range(366))::INT AS backlog_date FROM {{milestones}})
WHERE due_ts < backlog_date AND sent_ts < backlog_date AND (paid_ts < backlog_date) IS NOT TRUE
GROUP BY ALL
