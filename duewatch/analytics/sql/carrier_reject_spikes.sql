-- Weekly rejects against those of the eight weeks before.
WITH weekly AS (
    SELECT
        vendor, date_trunc('week', file_ts)::DATE AS week_start,
        count(DISTINCT (inv_id, msg_id, file_ts)) AS answer_count,
        count(DISTINCT (inv_id, msg_id, file_ts)) FILTER (result = 'reject') AS reject_count
    FROM {{dated_messages}} JOIN invoice USING (inv_id)
    WHERE feed = 'post_confirmation' AND vendor IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.*,
    coalesce(sum(p.answer_count), 0)::BIGINT AS prior_answers,
    coalesce(sum(p.reject_count), 0)::BIGINT AS prior_rejects,
    w.reject_count >= 5 AND prior_answers > 0
        AND w.reject_count * prior_answers > 2 * prior_rejects * w.answer_count AS is_spike
FROM weekly w
LEFT JOIN weekly p ON p.vendor = w.vendor AND w.week_start - p.week_start BETWEEN 7 AND 56
GROUP BY w.vendor, w.week_start, w.answer_count, w.reject_count
