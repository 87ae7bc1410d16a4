SELECT id_personnel, site_code, role, birth_date FROM staff
