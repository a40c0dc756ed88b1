-- The distinct rows of the last report of each check on each invoice.
SELECT DISTINCT * FROM close_confirmation
WHERE inv_id IS NOT NULL
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY inv_id, check_num)
