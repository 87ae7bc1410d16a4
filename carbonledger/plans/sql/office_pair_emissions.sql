SELECT ville_depart, ville_destination, sum(ges) AS impact_carbone FROM trip_scores
WHERE year(paris_date) = 2024 AND month(paris_date) = 5
  AND ville_depart IN (SELECT city FROM office_sites) AND ville_destination IN (SELECT city FROM office_sites)
GROUP BY ville_depart, ville_destination ORDER BY impact_carbone DESC
