WITH dated AS (
    SELECT *, md5(upper(listing_neighbourhood)) AS neigh_nk,
        md5(concat_ws('|', coalesce(property_type, 'UNK'), coalesce(room_type, 'UNK'),
            coalesce(accommodates, 0))) AS property_nk
    FROM listings_clean
    WHERE updated_at IS NOT NULL
), n AS (SELECT DISTINCT ON (neigh_nk) * FROM dated ORDER BY updated_at DESC, listing_id DESC
), p AS (SELECT DISTINCT ON (property_nk) * FROM dated ORDER BY updated_at DESC, listing_id DESC
), h AS (SELECT DISTINCT ON (host_id) * FROM dated ORDER BY updated_at DESC, listing_id DESC
)
SELECT m.listing_id, fact_month,
    coalesce(md5(n.neigh_nk || '|' || n.updated_at), '-1') AS neighbourhood_dim_id,
    coalesce(md5(p.property_nk || '|' || p.updated_at), '-1') AS property_dim_id,
    coalesce(md5(h.host_id || '|' || h.updated_at), '-1') AS host_dim_id,
    listing_lga_dim_id, host_lga_dim_id,
    active_flag, avg_price, avg_review_rating, total_stays_active, revenue_active
FROM located_listing_months AS m
LEFT JOIN n ON n.listing_neighbourhood = m.listing_neighbourhood AND n.updated_at <= anchor_ts
LEFT JOIN p ON p.property_type = m.property_type AND p.room_type = m.room_type
    AND p.accommodates = m.accommodates AND p.updated_at <= anchor_ts
LEFT JOIN h ON h.host_id = m.host_id AND h.updated_at <= anchor_ts
