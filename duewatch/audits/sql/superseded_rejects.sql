-- Invoices with a reject and another result.
SELECT
    inv_id,
    count(DISTINCT [result]) AS result_count,
    count(DISTINCT msg_id) FILTER (result = 'reject') AS reject_count,
    max(msg_id) FILTER (result = 'reject') AS last_reject_msg_id,
    max(msg_id) FILTER (result IS DISTINCT FROM 'reject') AS last_other_msg_id,
    coalesce(last_reject_msg_id > last_other_msg_id, false) AS reject_is_newer
FROM (SELECT *, lower(rtrim(result_type, ' ')) AS result FROM post_confirmation)
WHERE inv_id IS NOT NULL
GROUP BY inv_id
HAVING bool_or(result = 'reject') AND result_count > 1
