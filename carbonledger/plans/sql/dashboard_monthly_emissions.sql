SELECT CAST(m.mois AS INTEGER) AS mois, coalesce(sum(t.ges), 0.0) AS total_ges
FROM range(1, 13) m(mois)
LEFT JOIN trip_scores t ON year(t.paris_date) = 2024 AND month(t.paris_date) = m.mois
GROUP BY m.mois ORDER BY mois
