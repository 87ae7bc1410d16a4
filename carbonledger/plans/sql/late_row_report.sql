SELECT feed, site_code, lag_days, count(*) AS row_count FROM (
    SELECT 'trip' AS feed, site_code, CAST(date_diff('day', CAST(lt AS DATE), file_date) AS INTEGER) AS lag_days FROM trip_raw
    UNION ALL
    SELECT 'purchase', site_code, CAST(date_diff('day', CAST(lt AS DATE), file_date) AS INTEGER) FROM purchase_raw
) WHERE lag_days >= 1 GROUP BY ALL
