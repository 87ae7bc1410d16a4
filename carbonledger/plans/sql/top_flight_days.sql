SELECT paris_date, sum(ges) AS impact_total FROM trip_scores WHERE transport = 'Avion'
GROUP BY paris_date ORDER BY impact_total DESC, paris_date LIMIT 5
