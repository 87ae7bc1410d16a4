SELECT upper(ville_destination) AS ville_destination, sum(ges) AS total_ges FROM trip_scores
WHERE ville_destination IS NOT NULL AND year(paris_date) = 2024 AND month(paris_date) BETWEEN 5 AND 10
GROUP BY 1 ORDER BY total_ges DESC, ville_destination LIMIT 1
