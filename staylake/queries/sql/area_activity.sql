WITH areas AS (SELECT place AS listing_neighbourhood, min(lga_code) AS code FROM place_readings GROUP BY 1)
SELECT coalesce(code, '-1') AS lga_code, date_trunc('month', scraped_date)::DATE AS month,
    count(DISTINCT listing_id) AS listings,
    count(DISTINCT listing_id) FILTER (has_availability) AS active_listings,
    min(price) FILTER (has_availability) AS min_price, max(price) FILTER (has_availability) AS max_price
FROM typed_rows
LEFT JOIN areas USING (listing_neighbourhood)
WHERE scraped_date IS NOT NULL
GROUP BY ALL
