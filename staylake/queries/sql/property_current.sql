SELECT md5(concat_ws('|', coalesce(property_type, 'UNK'), coalesce(room_type, 'UNK'),
        coalesce(accommodates, 0))) AS property_nk,
    property_type, room_type, accommodates, updated_at
FROM listings_clean
QUALIFY row_number() OVER (PARTITION BY property_nk ORDER BY updated_at DESC NULLS FIRST, listing_id DESC) = 1
