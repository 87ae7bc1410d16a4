SELECT source_file, feed, site_code, file_date, count(*) AS row_count FROM (
    SELECT source_file, 'trip' AS feed, site_code, file_date FROM trip_raw
    UNION ALL SELECT source_file, 'purchase', site_code, file_date FROM purchase_raw
) WHERE file_date BETWEEN DATE '2024-04-29' AND DATE '2024-12-31'
GROUP BY ALL
