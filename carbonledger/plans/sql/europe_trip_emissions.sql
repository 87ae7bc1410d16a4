SELECT sum(ges) AS impact_carbone_missions_europe FROM trip_scores
WHERE year(paris_date) = 2024 AND month(paris_date) = 7
  AND (pays_depart IN ('France', 'Allemagne', 'England') OR pays_destination IN ('France', 'Allemagne', 'England'))
