SELECT id_mission, type_mission, ville_depart, pays_depart, ville_destination, pays_destination, transport,
    CASE WHEN round_trip THEN 'oui' ELSE 'non' END AS aller_retour, ges
FROM trip_scores
