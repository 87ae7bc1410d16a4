SELECT r.departure, r.destination,
    CASE WHEN r.departure_unresolved AND r.destination_unresolved THEN 'both'
         WHEN r.departure_unresolved THEN 'departure' ELSE 'destination' END AS missing,
    coalesce(c.n_trips, 0) AS n_trips, coalesce(c.n_flights, 0) AS n_flights
FROM routes r LEFT JOIN (
    SELECT ville_depart AS departure,
        CASE WHEN transport = 'Avion' AND ville_destination = 'Compiègne' THEN 'Paris' ELSE ville_destination END AS destination,
        count(*) AS n_trips, count(*) FILTER (WHERE transport = 'Avion') AS n_flights
    FROM trips
    WHERE NOT coalesce((transport IS NULL OR transport <> 'Avion') AND ville_depart = ville_destination, false)
    GROUP BY ALL
) c ON r.departure = c.departure AND r.destination = c.destination
WHERE r.distance_km IS NULL
