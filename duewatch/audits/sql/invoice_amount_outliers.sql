-- Amounts more than ten median deviations above the median of their carrier and currency.
WITH centred AS (
    SELECT inv_id, vendor, currency, amount, quantile_disc(amount, 0.5) OVER peers AS median_amount
    FROM invoice
    WHERE amount > 0 AND vendor IS NOT NULL AND currency IS NOT NULL
    WINDOW peers AS (PARTITION BY vendor, currency)
    QUALIFY count(*) OVER peers >= 20
), spread AS (
    SELECT *, quantile_disc(abs(amount - median_amount)::DECIMAL(19, 4), 0.5)
        OVER (PARTITION BY vendor, currency) AS median_deviation
    FROM centred
)
SELECT *, (amount - median_amount)::DOUBLE / median_deviation::DOUBLE AS score
FROM spread WHERE median_deviation > 0 AND amount - median_amount > 10 * median_deviation
