SELECT feed, record_id, n_rows, n_versions, n_files, n_versions > 1 AS conflicting FROM (
    SELECT 'trip' AS feed, id_mission AS record_id, count(*) AS n_rows,
        count(DISTINCT (id_mission, id_personnel, nom_personnel, prenom_personnel, date_mission, type_mission,
            ville_depart, pays_depart, ville_destination, pays_destination, transport, aller_retour)) AS n_versions,
        count(DISTINCT source_file) AS n_files
    FROM trip_feed GROUP BY id_mission
    UNION ALL
    SELECT 'purchase', id_materielinfo, count(*),
        count(DISTINCT (id_materielinfo, id_personnel, nom_personnel, prenom_personnel, date_achat, type, modele)),
        count(DISTINCT source_file)
    FROM purchase_feed GROUP BY id_materielinfo
) WHERE n_rows > 1
