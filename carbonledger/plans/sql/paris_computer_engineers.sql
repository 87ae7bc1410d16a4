SELECT count(*) AS nb_ingenieurs_info_paris FROM staff
WHERE role = 'Ingénieur Informaticien' AND site_code = 'PARIS'
