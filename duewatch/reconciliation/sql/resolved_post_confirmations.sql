-- The latest answer per result; a reject only while there is no other result.
WITH answers AS (
    SELECT *, lower(rtrim(result_type, ' ')) AS result
    FROM post_confirmation SEMI JOIN {{forwarded_overdue_invoices}} USING (inv_id)
)
SELECT DISTINCT inv_id, result_type, file_name, file_ts, isa, error_message
FROM answers a
WHERE msg_id = (
        SELECT max(msg_id) FROM answers o
        WHERE o.inv_id = a.inv_id AND o.result IS NOT DISTINCT FROM a.result
    )
    AND (
        result IS DISTINCT FROM 'reject'
        OR inv_id NOT IN (SELECT inv_id FROM answers WHERE result IS DISTINCT FROM 'reject')
    )
