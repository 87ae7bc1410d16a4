SELECT sum(p.ges) AS impact_carbone_ecrans
FROM purchase_scores p JOIN staff s ON p.id_personnel = s.id_personnel
WHERE contains(p.type, 'Ecran') AND s.role = 'Cadre'
  AND year(p.paris_date) = 2024 AND month(p.paris_date) BETWEEN 5 AND 9
