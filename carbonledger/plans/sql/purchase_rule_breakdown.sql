SELECT type, rule, count(*) AS n_items, sum(ges) AS total_ges FROM purchase_scores GROUP BY type, rule
