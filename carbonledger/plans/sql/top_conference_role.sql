SELECT s.role AS fonction_personnel, sum(t.ges) AS impact_total
FROM trip_scores t JOIN staff s ON t.id_personnel = s.id_personnel
WHERE t.type_mission = 'Conférence' AND year(t.paris_date) = 2024 AND month(t.paris_date) BETWEEN 5 AND 10
GROUP BY s.role ORDER BY impact_total DESC, fonction_personnel NULLS LAST LIMIT 1
