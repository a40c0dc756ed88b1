-- The invoices of each category and owner by the rules, by their owner after review.
SELECT
    i.issue_category, issue_owner AS rule_owner,
    lower(rtrim(if(w.inv_id IS NULL, issue_owner, owner_override), ' ')) AS final_owner,
    count(DISTINCT i.inv_id) AS invoice_count,
    invoice_count / sum(invoice_count) OVER (PARTITION BY i.issue_category, rule_owner) AS share
FROM {{classified_issues}} i
LEFT JOIN {{winning_reviews}} w
    ON i.inv_id = w.inv_id AND lower(i.issue_category) = lower(rtrim(w.issue_category, ' '))
GROUP BY i.issue_category, rule_owner, final_owner
