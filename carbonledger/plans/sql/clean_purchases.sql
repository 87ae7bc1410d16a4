SELECT id_materielinfo, id_personnel, site_code, file_date, local_time, paris_time, paris_date, type, modele
FROM purchases
