SELECT count(*) AS nb_ingenieurs_data_london FROM staff WHERE role = 'Ingénieur Data' AND site_code = 'LONDON'
