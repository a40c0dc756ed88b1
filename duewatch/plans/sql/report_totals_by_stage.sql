-- Control totals while last week's reports are replaced one at a time.
WITH stages(stage) AS (VALUES (1), (2), (3), (4)), held AS (
    SELECT 1 AS since, list_position(['summary', 'customer', 'provider'], report) AS until, *
    FROM {{report_totals on 2024-01-25}}
    UNION ALL
    SELECT if(report = 'summary', 2, 4), 4, * FROM {{report_totals}} WHERE report <> 'customer'
    UNION ALL
    SELECT 3, 4, * FROM {{report_totals on 2000-01-01}} WHERE report = 'customer'
)
SELECT stage, held.* EXCLUDE (since, until) FROM stages JOIN held ON stage BETWEEN since AND until
