SELECT id_mission, id_personnel, paris_date, type_mission, ville_depart, pays_depart, ville_destination,
    pays_destination, transport, round_trip, distance_km, distance_known, ges
FROM trip_scores
