-- Feed ids that name no invoice, with the invoices that they could mean.
WITH orphans AS (
    SELECT feed, inv_id, count(*) AS row_count, max(file_ts) AS last_ts
    FROM {{feed_messages}} ANTI JOIN invoice USING (inv_id) GROUP BY ALL
), spellings AS (
    SELECT inv_id AS meant, inv_id AS spelling FROM invoice
    UNION SELECT inv_id, inv_id[8:23] FROM invoice
)
SELECT
    feed, inv_id, row_count, last_ts, count(meant) AS candidate_count,
    CASE WHEN candidate_count = 1 THEN min(meant) END AS suggested_inv_id
FROM orphans LEFT JOIN spellings ON spelling = nullif(upper(trim(inv_id, ' ')), '')
GROUP BY feed, inv_id, row_count, last_ts
