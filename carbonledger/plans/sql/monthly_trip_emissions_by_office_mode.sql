SELECT CAST(year(t.paris_date) AS INTEGER) AS annee, CAST(month(t.paris_date) AS INTEGER) AS mois,
    s.site_code AS ville, t.transport, sum(t.ges) AS total_impact,
    printf('%04d-%02d', year(t.paris_date), month(t.paris_date)) AS periode
FROM trip_scores t JOIN staff s ON t.id_personnel = s.id_personnel
GROUP BY ALL ORDER BY annee, mois, ville, transport
