SELECT sum(ges) AS impact_carbone_pc_portables FROM purchase_scores
WHERE contains(type, 'PC portable') AND year(paris_date) = 2024 AND month(paris_date) BETWEEN 5 AND 10
