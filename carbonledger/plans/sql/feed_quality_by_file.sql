SELECT f.source_file, f.feed, f.row_count, f.rejected_count,
    f.row_count - f.rejected_count - coalesce(k.kept, 0) AS duplicate_count, coalesce(k.kept, 0) AS kept_count
FROM (
    SELECT source_file, 'trip' AS feed, count(*) AS row_count, count(reason) AS rejected_count FROM trip_parsed GROUP BY source_file
    UNION ALL
    SELECT source_file, 'purchase', count(*), count(reason) FROM purchase_parsed GROUP BY source_file
) f LEFT JOIN (
    SELECT source_file, 'trip' AS feed, count(*) AS kept FROM trips GROUP BY source_file
    UNION ALL SELECT source_file, 'purchase', count(*) FROM purchases GROUP BY source_file
) k ON f.source_file = k.source_file AND f.feed = k.feed
