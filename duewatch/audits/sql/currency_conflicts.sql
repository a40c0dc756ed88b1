-- Current requests and payments in another currency than their invoice.
WITH stated AS (
    SELECT inv_id, 'request' AS stage, msg_id, request_currency AS stated FROM {{latest_requests}}
    UNION ALL
    SELECT inv_id, 'payment', msg_id, paid_currency FROM {{latest_payments}}
)
SELECT
    inv_id, stage, upper(rtrim(stated, ' ')) AS message_currency,
    upper(rtrim(currency, ' ')) AS invoice_currency, amount, max(msg_id) AS last_msg_id
FROM stated JOIN invoice USING (inv_id)
WHERE message_currency <> invoice_currency
GROUP BY ALL
