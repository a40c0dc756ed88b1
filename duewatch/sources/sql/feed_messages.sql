-- The three feeds as one table.
SELECT 'payment_request' AS feed, * FROM payment_request
UNION ALL BY NAME
SELECT 'post_confirmation' AS feed, * FROM post_confirmation
UNION ALL BY NAME
SELECT 'close_confirmation' AS feed, * FROM close_confirmation
