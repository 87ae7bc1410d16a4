SELECT CAST(year(paris_date) AS INTEGER) AS annee, CAST(month(paris_date) AS INTEGER) AS mois, sum(ges) AS total_impact
FROM trip_scores GROUP BY ALL ORDER BY annee, mois
