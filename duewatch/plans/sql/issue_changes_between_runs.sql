-- The invoices whose reported categories differ between two weekly runs.
SELECT
    inv_id,
    CASE WHEN was.categories IS NULL THEN 'new' WHEN now.categories IS NULL THEN 'gone'
        ELSE 'moved' END AS change,
    was.categories AS categories_before, now.categories AS categories_after,
    vendor, currency, amount
FROM invoice
LEFT JOIN {{reported_categories before 2024-01-25}} AS was USING (inv_id)
LEFT JOIN {{reported_categories before 2024-02-01}} AS now USING (inv_id)
WHERE was.categories IS DISTINCT FROM now.categories
