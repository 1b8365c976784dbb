-- The fact with the attributes of its versions, and whether a row is of the last twelve months.
SELECT f.*, n.listing_neighbourhood, p.property_type, p.room_type, p.accommodates,
    h.host_id, h.host_is_superhost, la.lga_code, la.lga_name, ha.lga_name AS host_neighbourhood_lga,
    date_diff('month', fact_month, max(fact_month) OVER ()) < 12 AS recent
FROM fact_listing_monthly AS f
LEFT JOIN dim_neighbourhood AS n USING (neighbourhood_dim_id)
LEFT JOIN dim_property AS p USING (property_dim_id)
LEFT JOIN dim_host AS h USING (host_dim_id)
LEFT JOIN dim_lga AS la ON la.lga_dim_id = listing_lga_dim_id
LEFT JOIN dim_lga AS ha ON ha.lga_dim_id = host_lga_dim_id
