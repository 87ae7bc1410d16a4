SELECT count(*) AS nb_cadres_total FROM staff WHERE role = 'Cadre'
