-- Every path from an invoice toward a cost element, as far as it goes.
WITH copies AS (
    SELECT master_nid, inv_id AS copy_id
    FROM invoice_master JOIN invoice_ext USING (inv_nid)
    WHERE lower(rtrim(env_type, ' ')) = 'payment'
)
SELECT
    invoice.inv_id, inv_nid, copy_id, payer_detail.inv_id IS NOT NULL AS has_line, booking_tag,
    freight_bill.*, cost_element.fb_id IS NOT NULL AS is_complete, company_code
FROM invoice
LEFT JOIN invoice_ext ON invoice_ext.inv_id = invoice.inv_id
LEFT JOIN copies ON master_nid = inv_nid
LEFT JOIN payer_detail ON payer_detail.inv_id = copy_id
LEFT JOIN freight_bill ON freight_bill.fb_id = payer_detail.fb_id
LEFT JOIN cost_element ON cost_element.fb_id = freight_bill.fb_id
