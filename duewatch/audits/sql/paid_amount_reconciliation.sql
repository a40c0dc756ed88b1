-- Paid against approved amounts.
WITH compared AS (
    SELECT *, upper(rtrim(paid_currency, ' ')) = upper(rtrim(currency, ' ')) AS same_currency
    FROM invoice LEFT JOIN {{latest_payments}} USING (inv_id)
    WHERE msg_id IS NOT NULL OR lower(rtrim(status, ' ')) = 'closed'
)
SELECT
    inv_id, currency, amount, count(msg_id) AS payment_count,
    coalesce(sum(paid_amount) FILTER (same_currency), 0)::DECIMAL(19, 4) AS paid_total,
    (paid_total - amount)::DECIMAL(19, 4) AS difference,
    CASE
        WHEN payment_count = 0 THEN 'closed_unpaid'
        WHEN amount IS NULL OR bool_or(paid_amount IS NULL OR same_currency IS NULL) THEN 'unknown'
        WHEN bool_or(NOT same_currency) THEN 'other_currency'
        WHEN difference = 0 THEN 'exact'
        WHEN difference < 0 THEN 'short'
        ELSE 'over'
    END AS verdict
FROM compared GROUP BY inv_id, currency, amount
