SELECT * EXCLUDE (listing_neighbourhood)
FROM segment_figures
WHERE listing_neighbourhood IS NULL
