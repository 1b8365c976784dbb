SELECT md5(upper(listing_neighbourhood)) AS neigh_nk, listing_neighbourhood, updated_at
FROM listings_clean
WHERE listing_neighbourhood IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY neigh_nk ORDER BY updated_at DESC NULLS FIRST, listing_id DESC) = 1
