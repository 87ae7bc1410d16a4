SELECT avg(CAST(2024 - year(s.birth_date) AS DOUBLE)) AS age_moyen
FROM trip_scores t JOIN staff s ON t.id_personnel = s.id_personnel
WHERE t.type_mission = 'Formation' AND s.birth_date IS NOT NULL
  AND year(t.paris_date) = 2024 AND month(t.paris_date) BETWEEN 7 AND 9
