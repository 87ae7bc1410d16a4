SELECT s.role AS fonction_personnel,
    sum(coalesce(e.trip_ges, 0) + coalesce(e.equipment_ges, 0)) AS impact_total
FROM staff s LEFT JOIN employee_totals e ON s.id_personnel = e.id_personnel
GROUP BY s.role ORDER BY impact_total DESC, fonction_personnel NULLS LAST LIMIT 1
