SELECT ville_depart, ville_destination, sum(ges) AS total_ges, ville_depart || ' → ' || ville_destination AS trajet
FROM trip_scores
WHERE ville_depart = 'Paris' AND ville_destination IS NOT NULL
  AND id_personnel IN (SELECT id_personnel FROM staff)
GROUP BY ville_depart, ville_destination ORDER BY total_ges DESC, ville_destination LIMIT 5
