SELECT sum(p.ges) AS impact_carbone_pc_fixes
FROM purchase_scores p JOIN staff s ON p.id_personnel = s.id_personnel
WHERE contains(p.type, 'PC fixe sans ecran') AND s.role = 'Ingénieur Data'
  AND s.site_code IN ('PARIS', 'NEWYORK') AND year(p.paris_date) = 2024 AND month(p.paris_date) BETWEEN 5 AND 9
