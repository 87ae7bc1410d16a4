SELECT id_mission, id_personnel, site_code, file_date, local_time, paris_time, paris_date, type_mission,
    ville_depart, pays_depart, ville_destination, pays_destination, transport, round_trip
FROM trips
