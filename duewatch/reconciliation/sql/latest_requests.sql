-- The distinct rows of each invoice's request with the largest message id.
SELECT DISTINCT r.*
FROM payment_request r
JOIN (SELECT inv_id, max(msg_id) AS msg_id FROM payment_request GROUP BY inv_id)
    USING (inv_id, msg_id)
