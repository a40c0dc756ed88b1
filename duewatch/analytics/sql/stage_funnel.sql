-- The invoices of each due month and currency that reached each stage.
SELECT
    date_trunc('month', due_ts)::DATE AS due_month, currency, count(*) AS invoice_count,
    count(*) FILTER (inv_id IN (SELECT inv_id FROM payment_request)) AS forwarded_count,
    count(*) FILTER (inv_id IN (SELECT inv_id FROM post_confirmation)) AS answered_count,
    count(*) FILTER (inv_id IN (
        SELECT inv_id FROM post_confirmation WHERE lower(rtrim(result_type, ' ')) = 'accept'
    )) AS accepted_count,
    count(*) FILTER (inv_id IN (SELECT inv_id FROM close_confirmation)) AS paid_count,
    count(*) FILTER (lower(rtrim(status, ' ')) = 'closed') AS closed_count
FROM invoice GROUP BY due_month, currency
