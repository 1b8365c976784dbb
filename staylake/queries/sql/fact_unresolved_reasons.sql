WITH unresolved AS (
    SELECT m.*, 'host_dim_id' AS key_name, host_id IS NULL AS missing,
        (SELECT min(valid_from) FROM dim_host WHERE host_id = m.host_id) AS first_valid
    FROM listing_month_measures AS m
    JOIN fact_strict_grain USING (listing_id, fact_month)
    WHERE host_dim_id = '-1'
    UNION ALL
    SELECT m.*, 'neighbourhood_dim_id', listing_neighbourhood IS NULL,
        (SELECT min(valid_from) FROM dim_neighbourhood WHERE listing_neighbourhood = m.listing_neighbourhood)
    FROM listing_month_measures AS m
    JOIN fact_strict_grain USING (listing_id, fact_month)
    WHERE neighbourhood_dim_id = '-1'
    UNION ALL
    SELECT m.*, 'property_dim_id', property_type || room_type || accommodates IS NULL,
        (SELECT min(valid_from) FROM dim_property
         WHERE property_type = m.property_type AND room_type = m.room_type AND accommodates = m.accommodates)
    FROM listing_month_measures AS m
    JOIN fact_strict_grain USING (listing_id, fact_month)
    WHERE property_dim_id = '-1'
)
SELECT fact_month, key_name,
    CASE WHEN missing THEN 'missing_value' WHEN first_valid IS NULL THEN 'never_recorded'
         WHEN anchor_ts < first_valid THEN 'too_early' ELSE 'displaced' END AS reason,
    count(*) AS listing_months, coalesce(sum(revenue_active), 0)::DECIMAL(20, 2) AS revenue
FROM unresolved
GROUP BY ALL
