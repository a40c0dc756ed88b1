-- The closed invoices on which one of 100 evenly spaced points falls, by trying every point.
WITH line AS (
    SELECT
        inv_id, currency, vendor, amount,
        (sum(amount) OVER (PARTITION BY currency ORDER BY inv_id))::DECIMAL(19, 4)
            AS running_amount,
        (sum(amount) OVER (PARTITION BY currency))::DECIMAL(19, 4) AS total_amount
    FROM invoice
    WHERE lower(rtrim(status, ' ')) = 'closed' AND amount > 0 AND currency IS NOT NULL
)
SELECT * EXCLUDE (k), count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 101))::INT AS k FROM line)
WHERE total_amount * k > (running_amount - amount) * 100
    AND total_amount * k <= running_amount * 100
GROUP BY ALL
