SELECT listing_id, scraped_date, o.host_id, coalesce(host_dim_id, '-1') AS host_dim_id,
    h.valid_from, h.host_is_superhost, h.host_neighbourhood
FROM listings_clean AS o
ASOF LEFT JOIN dim_host AS h ON h.host_id = o.host_id AND o.updated_at >= h.valid_from
WHERE scraped_date IS NOT NULL
