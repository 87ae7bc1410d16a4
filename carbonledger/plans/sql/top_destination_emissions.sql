SELECT ville_destination, sum(ges) AS impact_total FROM trip_scores
WHERE ville_destination IS NOT NULL AND year(paris_date) = 2024 AND month(paris_date) BETWEEN 5 AND 10
GROUP BY ville_destination ORDER BY impact_total DESC, ville_destination LIMIT 1
