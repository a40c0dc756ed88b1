-- The messages that have an invoice id, a message id and a time.
SELECT *, lower(rtrim(result_type, ' ')) AS result FROM {{feed_messages}}
WHERE inv_id IS NOT NULL AND msg_id IS NOT NULL AND file_ts IS NOT NULL
