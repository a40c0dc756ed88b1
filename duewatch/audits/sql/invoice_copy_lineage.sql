-- The shortest loop-free path from each invoice to each copy, by walking them all.
WITH RECURSIVE links AS (
    SELECT DISTINCT master_nid, inv_nid FROM invoice_master WHERE inv_nid IS NOT NULL
), walks(inv_id, path) AS (
    SELECT inv_id, [inv_nid] FROM invoice JOIN invoice_ext USING (inv_id)
    UNION ALL
    SELECT inv_id, list_append(path, inv_nid)
    FROM walks JOIN links ON master_nid = path[-1]
    WHERE NOT list_contains(path, inv_nid)
)
SELECT
    walks.inv_id, path[-1] AS copy_nid, invoice_ext.inv_id AS copy_inv_id,
    min(len(path) - 1)::INT AS hops
FROM walks LEFT JOIN invoice_ext ON inv_nid = path[-1]
WHERE len(path) > 1
GROUP BY ALL
