SELECT id_mission, distance_km, ges AS flight_ges,
    distance_km * 1.2 * (CASE WHEN distance_km < 200 THEN 0.018 ELSE 0.0033 END) * rt / 1000 AS train_ges,
    ges - distance_km * 1.2 * (CASE WHEN distance_km < 200 THEN 0.018 ELSE 0.0033 END) * rt / 1000 AS savings_ges
FROM trip_scores WHERE transport = 'Avion' AND distance_known AND distance_km <= 700
