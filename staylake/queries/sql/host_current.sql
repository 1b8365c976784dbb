SELECT host_id, host_name, host_since, host_is_superhost, host_neighbourhood, updated_at
FROM listings_clean
WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY updated_at DESC NULLS FIRST, listing_id DESC) = 1
