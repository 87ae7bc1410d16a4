SELECT 'role' AS kind, r.fonction_personnel AS label, m.canonical, count(*) AS n_rows
FROM staff_roster r LEFT JOIN roles m ON r.fonction_personnel = m.label GROUP BY ALL
UNION ALL
SELECT 'purpose', t.type_mission, coalesce(m.canonical, 'Autre'), count(*)
FROM trip_feed t LEFT JOIN purposes m ON t.type_mission = m.label GROUP BY ALL
