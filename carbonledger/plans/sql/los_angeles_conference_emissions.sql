SELECT sum(t.ges) AS impact_seminaires
FROM trip_scores t JOIN staff s ON t.id_personnel = s.id_personnel
WHERE t.type_mission = 'Conférence' AND s.site_code = 'LOSANGELES'
  AND year(t.paris_date) = 2024 AND month(t.paris_date) = 7
