SELECT * EXCLUDE (property_type, room_type, accommodates)
FROM segment_figures
WHERE listing_neighbourhood IS NOT NULL
