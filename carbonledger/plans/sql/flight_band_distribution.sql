SELECT CASE WHEN NOT distance_known THEN 'unknown' WHEN distance_km + 95 < 1000 THEN 'short'
            WHEN distance_km + 95 < 3500 THEN 'medium' ELSE 'long' END AS band,
    count(*) AS n_flights, sum(ges) AS total_ges, coalesce(sum(distance_km), 0.0) AS total_km
FROM trip_scores WHERE transport = 'Avion' GROUP BY band
