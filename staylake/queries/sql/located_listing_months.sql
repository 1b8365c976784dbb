-- Each listing-month, once for each pair of readings of its own place and its host's.
SELECT m.*, l.lga_code AS listing_code, h.lga_code AS host_code,
    coalesce(la.lga_dim_id, '-1') AS listing_lga_dim_id,
    coalesce(ha.lga_dim_id, '-1') AS host_lga_dim_id
FROM listing_month_measures AS m
LEFT JOIN place_readings AS l ON l.place = m.listing_neighbourhood
LEFT JOIN place_readings AS h ON h.place = m.host_neighbourhood
LEFT JOIN dim_lga AS la ON la.lga_code = l.lga_code AND la.valid_from <= anchor_ts
LEFT JOIN dim_lga AS ha ON ha.lga_code = h.lga_code AND ha.valid_from <= anchor_ts
