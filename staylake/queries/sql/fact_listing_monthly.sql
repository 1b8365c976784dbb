SELECT listing_id, fact_month,
    coalesce(neighbourhood_dim_id, '-1') AS neighbourhood_dim_id,
    coalesce(property_dim_id, '-1') AS property_dim_id,
    coalesce(host_dim_id, '-1') AS host_dim_id,
    listing_lga_dim_id, host_lga_dim_id,
    active_flag, avg_price, avg_review_rating, total_stays_active, revenue_active
FROM located_listing_months AS m
LEFT JOIN dim_neighbourhood AS n ON n.listing_neighbourhood = m.listing_neighbourhood
    AND n.valid_from <= anchor_ts AND (n.valid_to <= anchor_ts) IS NOT TRUE
LEFT JOIN dim_property AS p
    ON p.property_type = m.property_type AND p.room_type = m.room_type AND p.accommodates = m.accommodates
    AND p.valid_from <= anchor_ts AND (p.valid_to <= anchor_ts) IS NOT TRUE
LEFT JOIN dim_host AS h ON h.host_id = m.host_id
    AND h.valid_from <= anchor_ts AND (h.valid_to <= anchor_ts) IS NOT TRUE
