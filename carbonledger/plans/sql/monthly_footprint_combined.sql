SELECT annee, mois, sum(trip_ges) AS trip_ges, sum(equipment_ges) AS equipment_ges,
    sum(trip_ges) + sum(equipment_ges) AS total_ges
FROM (
    SELECT CAST(year(paris_date) AS INTEGER) AS annee, CAST(month(paris_date) AS INTEGER) AS mois,
        ges AS trip_ges, 0.0 AS equipment_ges FROM trip_scores
    UNION ALL
    SELECT CAST(year(paris_date) AS INTEGER), CAST(month(paris_date) AS INTEGER), 0.0, ges FROM purchase_scores
) GROUP BY annee, mois ORDER BY annee, mois
