SELECT CAST(year(paris_date) AS INTEGER) AS annee, CAST(month(paris_date) AS INTEGER) AS mois,
    sum(ges) AS total_impact, printf('%04d-%02d', year(paris_date), month(paris_date)) AS periode
FROM purchase_scores GROUP BY ALL ORDER BY annee, mois
