-- The fact of a warehouse that has had every monthly file but the latest.
WITH earlier AS (SELECT max(file_no) - 1 AS last_no FROM monthly_files
), n AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY neigh_nk ORDER BY file_no) AS valid_to
    FROM neighbourhood_versions WHERE file_no <= (FROM earlier)
), p AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY property_nk ORDER BY file_no) AS valid_to
    FROM property_versions WHERE file_no <= (FROM earlier)
), h AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY host_id ORDER BY file_no) AS valid_to
    FROM host_versions WHERE file_no <= (FROM earlier)
)
SELECT listing_id, fact_month,
    coalesce(neighbourhood_dim_id, '-1') AS neighbourhood_dim_id,
    coalesce(property_dim_id, '-1') AS property_dim_id,
    coalesce(host_dim_id, '-1') AS host_dim_id,
    coalesce(la.lga_dim_id, '-1') AS listing_lga_dim_id,
    coalesce(ha.lga_dim_id, '-1') AS host_lga_dim_id,
    active_flag, avg_price, avg_review_rating, total_stays_active, revenue_active
FROM monthly_measures_after_each_file AS m
LEFT JOIN n ON n.listing_neighbourhood = m.listing_neighbourhood
    AND n.valid_from <= anchor_ts AND anchor_ts < n.valid_to
LEFT JOIN p ON p.property_type = m.property_type AND p.room_type = m.room_type
    AND p.accommodates = m.accommodates AND p.valid_from <= anchor_ts AND anchor_ts < p.valid_to
LEFT JOIN h ON h.host_id = m.host_id AND h.valid_from <= anchor_ts AND anchor_ts < h.valid_to
LEFT JOIN place_readings AS lr ON lr.place = m.listing_neighbourhood
LEFT JOIN place_readings AS hr ON hr.place = m.host_neighbourhood
LEFT JOIN dim_lga AS la ON la.lga_code = lr.lga_code AND la.valid_from <= anchor_ts
LEFT JOIN dim_lga AS ha ON ha.lga_code = hr.lga_code AND ha.valid_from <= anchor_ts
WHERE m.file_no = (FROM earlier)
