-- The invoices that can be compared, with their number reduced to letters and digits.
SELECT *, upper(regexp_replace(inv_key, '[^a-zA-Z0-9]', '', 'g')) AS clean_key
FROM invoice
WHERE clean_key <> '' AND vendor IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
