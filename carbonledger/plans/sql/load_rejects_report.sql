SELECT feed, reason, row_count FROM (
    SELECT 'trip' AS feed, reason, count(*) AS row_count FROM trip_parsed WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'trip', 'duplicate', sum(n_valid - 1) FROM trips
    UNION ALL SELECT 'trip', reject_reason, count(*) FROM trip_scores_all WHERE reject_reason IS NOT NULL GROUP BY reject_reason
    UNION ALL SELECT 'purchase', reason, count(*) FROM purchase_parsed WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'purchase', 'duplicate', sum(n_valid - 1) FROM purchases
    UNION ALL SELECT 'purchase', 'unknown_model', count(*) FROM purchase_scores_all WHERE rule IS NULL
) WHERE row_count > 0
