-- Equal charges whose numbers are one edit apart, by trying every pair.
WITH bills AS {{comparable_invoices}}
SELECT
    a.inv_id AS inv_id_a, b.inv_id AS inv_id_b, vendor, currency, amount,
    a.clean_key AS key_a, b.clean_key AS key_b
FROM bills a JOIN bills b USING (vendor, currency, amount)
WHERE a.inv_id < b.inv_id AND levenshtein(a.clean_key, b.clean_key) = 1
