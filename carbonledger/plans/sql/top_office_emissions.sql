SELECT s.site_code AS ville,
    sum(coalesce(e.trip_ges, 0) + coalesce(e.equipment_ges, 0)) AS impact_total
FROM staff s LEFT JOIN employee_totals e ON s.id_personnel = e.id_personnel
GROUP BY s.site_code ORDER BY impact_total DESC, ville LIMIT 1
