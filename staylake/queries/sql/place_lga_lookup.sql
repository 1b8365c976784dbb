SELECT *
FROM place_readings
WHERE place IN (SELECT unnest([listing_neighbourhood, host_neighbourhood]) FROM listings_clean)
