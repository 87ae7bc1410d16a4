SELECT id_personnel, n_trips, trip_ges, n_items, equipment_ges, trip_ges + equipment_ges AS total_ges,
    coalesce(id_personnel IN (SELECT id_personnel FROM staff), false) AS on_roster
FROM employee_totals
