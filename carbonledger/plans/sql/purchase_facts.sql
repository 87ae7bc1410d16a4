SELECT id_materielinfo, id_personnel, CAST(strftime(paris_date, '%Y%m%d') AS INTEGER) AS key_date FROM purchases
