SELECT 'trip' AS feed, id_mission AS record_id, paris_date, site_code FROM trips WHERE paris_date = file_date
UNION ALL
SELECT 'purchase', id_materielinfo, paris_date, site_code FROM purchases WHERE paris_date = file_date
