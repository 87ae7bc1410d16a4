WITH RECURSIVE
sites AS (
    SELECT site_code, min(zone) AS zone FROM office_sites GROUP BY site_code
),
purposes AS (
    SELECT label, min(canonical) AS canonical FROM label_map WHERE kind = 'purpose' GROUP BY label
),
roles AS (
    SELECT label, min(canonical) AS canonical FROM label_map WHERE kind = 'role' GROUP BY label
),
trip_raw AS (
    SELECT t.*,
        nullif(regexp_extract(source_file, '([^/]+)/(MISSION/|INFORMATIQUE/)?[^/]+$', 1), '') AS site_code,
        CAST(try_strptime(nullif(regexp_extract(source_file, '_([0-9]{8})\.txt$', 1), ''), '%Y%m%d') AS DATE) AS file_date,
        CASE WHEN regexp_full_match(date_mission, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date_mission, '%Y-%m-%d %H:%M:%S') END AS lt
    FROM trip_feed t
),
trip_zoned AS (
    SELECT r.*, coalesce(s.zone, 'UTC') AS z,
        timezone('UTC', timezone(coalesce(s.zone, 'UTC'), r.lt)) AS u
    FROM trip_raw r LEFT JOIN sites s ON r.site_code = s.site_code
),
trip_parsed AS (
    SELECT *,
        CASE WHEN lt IS NULL THEN 'malformed_time'
             WHEN timezone(z, timezone('UTC', u)) <> lt THEN 'nonexistent_time'
             WHEN timezone(z, timezone('UTC', u - INTERVAL 1 HOUR)) = lt
               OR timezone(z, timezone('UTC', u + INTERVAL 1 HOUR)) = lt THEN 'ambiguous_time'
        END AS reason
    FROM trip_zoned
),
trip_ranked AS (
    SELECT *,
        CAST(timezone('Europe/Paris', timezone('UTC', u)) AS TIMESTAMP) AS paris_time,
        row_number() OVER (PARTITION BY id_mission ORDER BY
            file_date NULLS FIRST, lt NULLS FIRST, source_file NULLS FIRST, id_personnel NULLS FIRST,
            nom_personnel NULLS FIRST, prenom_personnel NULLS FIRST, date_mission NULLS FIRST,
            type_mission NULLS FIRST, ville_depart NULLS FIRST, pays_depart NULLS FIRST,
            ville_destination NULLS FIRST, pays_destination NULLS FIRST, transport NULLS FIRST,
            aller_retour NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY id_mission) AS n_valid
    FROM trip_parsed WHERE reason IS NULL
),
trips AS (
    SELECT r.id_mission, r.id_personnel, r.site_code, r.file_date, r.lt AS local_time, r.paris_time,
        CAST(r.paris_time AS DATE) AS paris_date, coalesce(p.canonical, 'Autre') AS type_mission,
        r.ville_depart, r.pays_depart, r.ville_destination, r.pays_destination, r.transport,
        coalesce(r.aller_retour = 'oui', false) AS round_trip, r.n_valid, r.source_file
    FROM trip_ranked r LEFT JOIN purposes p ON r.type_mission = p.label
    WHERE r.rn = 1
),
purchase_raw AS (
    SELECT t.*,
        nullif(regexp_extract(source_file, '([^/]+)/(MISSION/|INFORMATIQUE/)?[^/]+$', 1), '') AS site_code,
        CAST(try_strptime(nullif(regexp_extract(source_file, '_([0-9]{8})\.txt$', 1), ''), '%Y%m%d') AS DATE) AS file_date,
        CASE WHEN regexp_full_match(date_achat, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date_achat, '%Y-%m-%d %H:%M:%S') END AS lt
    FROM purchase_feed t
),
purchase_zoned AS (
    SELECT r.*, coalesce(s.zone, 'UTC') AS z,
        timezone('UTC', timezone(coalesce(s.zone, 'UTC'), r.lt)) AS u
    FROM purchase_raw r LEFT JOIN sites s ON r.site_code = s.site_code
),
purchase_parsed AS (
    SELECT *,
        CASE WHEN lt IS NULL THEN 'malformed_time'
             WHEN timezone(z, timezone('UTC', u)) <> lt THEN 'nonexistent_time'
             WHEN timezone(z, timezone('UTC', u - INTERVAL 1 HOUR)) = lt
               OR timezone(z, timezone('UTC', u + INTERVAL 1 HOUR)) = lt THEN 'ambiguous_time'
        END AS reason
    FROM purchase_zoned
),
purchase_ranked AS (
    SELECT *,
        CAST(timezone('Europe/Paris', timezone('UTC', u)) AS TIMESTAMP) AS paris_time,
        row_number() OVER (PARTITION BY id_materielinfo ORDER BY
            file_date NULLS FIRST, lt NULLS FIRST, source_file NULLS FIRST, id_personnel NULLS FIRST,
            nom_personnel NULLS FIRST, prenom_personnel NULLS FIRST, date_achat NULLS FIRST,
            type NULLS FIRST, modele NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY id_materielinfo) AS n_valid
    FROM purchase_parsed WHERE reason IS NULL
),
purchases AS (
    SELECT id_materielinfo, id_personnel, site_code, file_date, lt AS local_time, paris_time,
        CAST(paris_time AS DATE) AS paris_date, type, modele, n_valid, source_file
    FROM purchase_ranked WHERE rn = 1
),
staff AS (
    SELECT s.id_personnel, s.site_code, r.canonical AS role,
        CASE WHEN regexp_full_match(s.dt_naiss, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(s.dt_naiss, '%Y-%m-%d') AS DATE) END AS birth_date
    FROM (
        SELECT id_personnel,
            nullif(regexp_extract(source_file, '([^/]+)/(MISSION/|INFORMATIQUE/)?[^/]+$', 1), '') AS site_code,
            fonction_personnel, dt_naiss,
            row_number() OVER (PARTITION BY id_personnel,
                nullif(regexp_extract(source_file, '([^/]+)/(MISSION/|INFORMATIQUE/)?[^/]+$', 1), '')
                ORDER BY fonction_personnel NULLS LAST, dt_naiss NULLS LAST) AS rn
        FROM staff_roster
    ) s LEFT JOIN roles r ON s.fonction_personnel = r.label
    WHERE s.rn = 1
),
coords AS (
    SELECT city, arg_min(latitude, line_no) AS lat, arg_min(longitude, line_no) AS lon
    FROM city_coordinates GROUP BY city
),
usable_coords AS (
    SELECT * FROM coords WHERE lat IS NOT NULL AND lon IS NOT NULL
),
stored AS (
    SELECT a AS departure, b AS destination, arg_min(distance_km, line_no) AS stored_km
    FROM (
        SELECT departure AS a, destination AS b, line_no, distance_km FROM known_routes
        UNION ALL
        SELECT destination AS a, departure AS b, line_no, distance_km FROM known_routes
    ) GROUP BY a, b
),
trip_pairs AS (
    SELECT DISTINCT ville_depart AS departure,
        CASE WHEN transport = 'Avion' AND ville_destination = 'Compiègne' THEN 'Paris'
             ELSE ville_destination END AS destination
    FROM trips
    WHERE ville_depart IS NOT NULL
      AND (CASE WHEN transport = 'Avion' AND ville_destination = 'Compiègne' THEN 'Paris'
                ELSE ville_destination END) IS NOT NULL
),
pair_points AS (
    SELECT p.departure, p.destination, s.stored_km,
        c1.lat AS lat1, c1.lon AS lon1, c2.lat AS lat2, c2.lon AS lon2
    FROM trip_pairs p
    LEFT JOIN stored s ON p.departure = s.departure AND p.destination = s.destination
    LEFT JOIN usable_coords c1 ON p.departure = c1.city
    LEFT JOIN usable_coords c2 ON p.destination = c2.city
),
vincenty_start AS (
    SELECT DISTINCT lat1, lon1, lat2, lon2,
        radians(lon2 - lon1) AS big_l,
        atan((1 - 1 / 298.257223563) * tan(radians(lat1))) AS u1,
        atan((1 - 1 / 298.257223563) * tan(radians(lat2))) AS u2
    FROM pair_points
    WHERE stored_km IS NULL AND lat1 IS NOT NULL AND lat2 IS NOT NULL
),
vincenty_loop AS (
    SELECT lat1, lon1, lat2, lon2, big_l, sin(u1) AS su1, cos(u1) AS cu1, sin(u2) AS su2, cos(u2) AS cu2,
        big_l AS lam, 0 AS i
    FROM vincenty_start
    UNION ALL
    SELECT lat1, lon1, lat2, lon2, big_l, su1, cu1, su2, cu2,
        CASE WHEN ss = 0 THEN lam
             ELSE big_l + (1 - c) * (1 / 298.257223563) * sa
                  * (sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))) END AS lam,
        i + 1 AS i
    FROM (
        SELECT *, (1 / 298.257223563) / 16 * c2a * (4 + (1 / 298.257223563) * (4 - 3 * c2a)) AS c
        FROM (
            SELECT *, 1 - sa * sa AS c2a,
                CASE WHEN sa * sa = 1 THEN 0 ELSE cs - 2 * su1 * su2 / (1 - sa * sa) END AS c2m
            FROM (
                SELECT *, atan2(ss, cs) AS sig,
                    CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa
                FROM (
                    SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                        su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                    FROM vincenty_loop WHERE i < 60
                )
            )
        )
    )
),
vincenty_final AS (
    SELECT lat1, lon1, lat2, lon2, ss, cs, atan2(ss, cs) AS sig, c2a, c2m
    FROM (
        SELECT *, 1 - sa * sa AS c2a,
            CASE WHEN sa * sa = 1 THEN 0 ELSE cs - 2 * su1 * su2 / (1 - sa * sa) END AS c2m
        FROM (
            SELECT *, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa
            FROM (
                SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                    su1 * su2 + cu1 * cu2 * cos(lam) AS cs
                FROM vincenty_loop WHERE i = 60
            )
        )
    )
),
vincenty_km AS (
    SELECT lat1, lon1, lat2, lon2,
        CASE WHEN ss = 0 THEN 0.0 ELSE
            6356752.314245179 * big_a * (sig - big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) / 1000 END AS km
    FROM (
        SELECT *, 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq))) AS big_a,
            u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq))) AS big_b
        FROM (
            SELECT *, c2a * (6378137.0 * 6378137.0 - 6356752.314245179 * 6356752.314245179)
                / (6356752.314245179 * 6356752.314245179) AS u_sq
            FROM vincenty_final
        )
    )
),
routes AS (
    SELECT p.departure, p.destination,
        coalesce(p.stored_km, v.km) AS distance_km,
        CASE WHEN p.stored_km IS NOT NULL THEN 'route'
             WHEN p.lat1 IS NOT NULL AND p.lat2 IS NOT NULL THEN 'coordinates' END AS source,
        p.lat1 IS NULL AS departure_unresolved, p.lat2 IS NULL AS destination_unresolved
    FROM pair_points p
    LEFT JOIN vincenty_km v ON p.lat1 = v.lat1 AND p.lon1 = v.lon1 AND p.lat2 = v.lat2 AND p.lon2 = v.lon2
),
trip_rows AS (
    SELECT t.*,
        CASE WHEN t.transport = 'Avion' THEN r.distance_km
             WHEN t.transport IN ('Taxi', 'Transports en commun', 'Train') THEN
                CASE WHEN t.ville_depart = t.ville_destination THEN 5.0 ELSE r.distance_km END
        END AS distance_km,
        CASE WHEN t.round_trip THEN 2.0 ELSE 1.0 END AS rt
    FROM trips t
    LEFT JOIN routes r ON t.ville_depart = r.departure
        AND (CASE WHEN t.transport = 'Avion' AND t.ville_destination = 'Compiègne' THEN 'Paris'
                  ELSE t.ville_destination END) = r.destination
),
trip_scores_all AS (
    SELECT *, distance_km IS NOT NULL AS distance_known,
        CASE WHEN transport IS NULL OR transport NOT IN ('Avion', 'Taxi', 'Transports en commun', 'Train')
                THEN 'unknown_mode'
             WHEN transport <> 'Avion' AND distance_km IS NULL THEN 'unknown_distance' END AS reject_reason,
        CASE WHEN transport = 'Avion' THEN coalesce((distance_km + 95) * (CASE WHEN distance_km + 95 < 1000 THEN 0.2586
                                                                     WHEN distance_km + 95 < 3500 THEN 0.1875
                                                                     ELSE 0.152 END) * rt, 0.0)
             WHEN transport = 'Taxi' THEN distance_km * 1.2 * 2 * 0.2156 * rt
             WHEN transport = 'Transports en commun' THEN distance_km * ((1.2 + 1.7 + 1.5) / 3) * 0.047 * rt
             WHEN transport = 'Train' THEN distance_km * 1.2 * (CASE WHEN distance_km < 200 THEN 0.018 ELSE 0.0033 END) * rt
        END / 1000 AS ges
    FROM trip_rows
),
trip_scores AS (
    SELECT * FROM trip_scores_all WHERE reject_reason IS NULL
),
catalogue_mean AS (
    SELECT avg(impact) AS mean_impact FROM impact_catalogue
),
model_impact AS (
    SELECT modele, arg_min(impact, line_no) AS impact FROM impact_catalogue GROUP BY modele
),
default_impact AS (
    SELECT type, arg_min(impact, line_no) AS impact FROM impact_catalogue
    WHERE modele = 'modèle par défaut' GROUP BY type
),
purchase_scores_all AS (
    SELECT p.*,
        CASE WHEN named THEN m.impact ELSE coalesce(d.impact, (SELECT mean_impact FROM catalogue_mean)) END AS impact_kg,
        CASE WHEN named THEN (CASE WHEN m.impact IS NOT NULL THEN 'model' END)
             WHEN d.impact IS NOT NULL THEN 'type_default' ELSE 'catalogue_mean' END AS rule
    FROM (
        SELECT *, NOT (modele IS NULL OR regexp_full_match(modele, '\s*')) AND modele <> 'modèle par défaut' AS named
        FROM purchases
    ) p
    LEFT JOIN model_impact m ON p.named AND p.modele = m.modele
    LEFT JOIN default_impact d ON NOT p.named AND p.type = d.type
),
purchase_scores AS (
    SELECT *, impact_kg / 1000 AS ges FROM purchase_scores_all WHERE rule IS NOT NULL
),
employee_totals AS (
    SELECT id_personnel, sum(trip_ges) AS trip_ges, sum(equipment_ges) AS equipment_ges,
        sum(n_trips) AS n_trips, sum(n_items) AS n_items
    FROM (
        SELECT id_personnel, sum(ges) AS trip_ges, 0.0 AS equipment_ges, count(*) AS n_trips, 0 AS n_items
        FROM trip_scores GROUP BY id_personnel
        UNION ALL
        SELECT id_personnel, 0.0, sum(ges), 0, count(*) FROM purchase_scores GROUP BY id_personnel
    ) GROUP BY id_personnel
),
