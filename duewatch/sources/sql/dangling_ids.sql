-- The ids of each linking column that are missing from the column that they point to.
WITH to_invoice AS (
    SELECT feed || '.inv_id' AS origin, inv_id AS id FROM {{feed_messages}}
    UNION ALL SELECT 'task_error.inv_id', inv_id FROM task_error
    UNION ALL SELECT 'overrides.inv_id', inv_id FROM overrides
), to_ext(origin, id) AS (
    SELECT 'invoice.inv_id', inv_id FROM invoice
    UNION ALL SELECT 'payer_detail.inv_id', inv_id FROM payer_detail
), to_surrogate(origin, id) AS (
    SELECT 'invoice_master.master_nid', master_nid FROM invoice_master
    UNION ALL SELECT 'invoice_master.inv_nid', inv_nid FROM invoice_master
), to_bill(origin, id) AS (
    SELECT 'payer_detail.fb_id', fb_id FROM payer_detail
    UNION ALL SELECT 'cost_element.fb_id', fb_id FROM cost_element
), checked AS (
    SELECT *, 'invoice.inv_id' AS target, id IN (SELECT inv_id FROM invoice) AS known
    FROM to_invoice
    UNION ALL SELECT *, 'invoice_ext.inv_id', id IN (SELECT inv_id FROM invoice_ext) FROM to_ext
    UNION ALL SELECT *, 'invoice_ext.inv_nid', id IN (SELECT inv_nid FROM invoice_ext)
    FROM to_surrogate
    UNION ALL SELECT *, 'freight_bill.fb_id', id IN (SELECT fb_id FROM freight_bill) FROM to_bill
)
SELECT
    origin, target, count(*) AS row_count, count(*) FILTER (NOT known) AS dangling_rows,
    count(DISTINCT id) FILTER (NOT known) AS dangling_ids
FROM checked WHERE id IS NOT NULL GROUP BY ALL
