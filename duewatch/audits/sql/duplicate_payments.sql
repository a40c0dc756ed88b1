-- One amount paid on one invoice under several checks.
SELECT
    inv_id, paid_currency, paid_amount, count(DISTINCT check_num) AS check_count,
    min(check_num) AS first_check, max(check_num) AS last_check,
    (paid_amount * (check_count - 1))::DECIMAL(19, 4) AS excess_amount
FROM {{latest_payments}}
WHERE paid_amount > 0 AND paid_currency IS NOT NULL
GROUP BY inv_id, paid_currency, paid_amount
HAVING check_count > 1
