-- The messages with a valid control number.
SELECT *, TRY_CAST(isa AS BIGINT) AS control_number
FROM {{feed_messages}} WHERE regexp_full_match(isa, '[0-9]{1,9}')
