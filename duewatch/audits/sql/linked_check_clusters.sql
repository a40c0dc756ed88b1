-- Each check with the smallest check that it reaches through shared invoices.
WITH RECURSIVE paid AS (
    SELECT DISTINCT inv_id, check_num FROM close_confirmation
    WHERE inv_id IS NOT NULL AND check_num IS NOT NULL
), stars AS (
    SELECT check_num, min(check_num) OVER (PARTITION BY inv_id) AS other FROM paid
), ties AS (
    SELECT check_num, other FROM stars UNION SELECT other, check_num FROM stars
), reached(origin, check_num) AS (
    SELECT check_num, check_num FROM stars GROUP BY check_num HAVING min(other) = check_num
    UNION
    SELECT origin, other FROM reached JOIN ties USING (check_num) WHERE other > origin
), grouped AS (
    SELECT check_num, min(origin) AS group_id FROM reached GROUP BY check_num
), sizes AS (
    SELECT group_id, count(DISTINCT check_num) AS group_checks,
           count(DISTINCT inv_id) AS group_invoices
    FROM grouped JOIN paid USING (check_num) GROUP BY group_id
)
SELECT * FROM grouped JOIN sizes USING (group_id)
