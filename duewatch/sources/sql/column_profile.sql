-- Row, null, distinct and blank counts of every source column.
WITH tables AS (
    SELECT 'invoice' AS table_name, to_json(t) AS cells FROM invoice t
    UNION ALL SELECT 'payment_request', to_json(t) FROM payment_request t
    UNION ALL SELECT 'post_confirmation', to_json(t) FROM post_confirmation t
    UNION ALL SELECT 'close_confirmation', to_json(t) FROM close_confirmation t
    UNION ALL SELECT 'task_error', to_json(t) FROM task_error t
    UNION ALL SELECT 'overrides', to_json(t) FROM overrides t
    UNION ALL SELECT 'invoice_ext', to_json(t) FROM invoice_ext t
    UNION ALL SELECT 'invoice_master', to_json(t) FROM invoice_master t
    UNION ALL SELECT 'payer_detail', to_json(t) FROM payer_detail t
    UNION ALL SELECT 'freight_bill', to_json(t) FROM freight_bill t
    UNION ALL SELECT 'cost_element', to_json(t) FROM cost_element t
    UNION ALL SELECT 'owners', to_json(t) FROM owners t
), cell AS (
    SELECT table_name, column_name, true AS is_row, cells ->> column_name AS value
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM tables)
), declared AS (
    SELECT DISTINCT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'invoice', 'payment_request', 'post_confirmation', 'close_confirmation', 'task_error',
        'overrides', 'invoice_ext', 'invoice_master', 'payer_detail', 'freight_bill',
        'cost_element', 'owners'
    )
)
SELECT table_name, column_name,
       count(is_row) AS row_count,
       count(is_row) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (replace(value, ' ', '') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM declared LEFT JOIN cell USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
