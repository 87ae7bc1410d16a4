SELECT s.site_code AS ville,
    sum(coalesce(e.trip_ges, 0) * greatest(coalesce(k.k, 0), 1)
        + coalesce(e.equipment_ges, 0) * greatest(coalesce(m.m, 0), 1)) AS impact_total
FROM staff s
LEFT JOIN employee_totals e ON s.id_personnel = e.id_personnel
LEFT JOIN (SELECT id_personnel, count(*) AS m FROM trips GROUP BY id_personnel) m ON s.id_personnel = m.id_personnel
LEFT JOIN (SELECT id_personnel, count(*) AS k FROM purchases GROUP BY id_personnel) k ON s.id_personnel = k.id_personnel
GROUP BY s.site_code ORDER BY impact_total DESC, ville LIMIT 1
