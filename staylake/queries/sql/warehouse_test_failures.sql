-- Of the 35 tests, only these three can fail while area and census codes are unique.
SELECT 'listings_clean' AS table_name, 'updated_at' AS column_name, 'not_null' AS test_name,
    updated_at::VARCHAR AS value, count(*) AS row_count
FROM listings_clean
WHERE updated_at IS NULL
GROUP BY 4
UNION ALL
SELECT 'suburb_bridge', 'lga_code_suburb_name', 'unique', lga_code || '-' || suburb_name, count(*)
FROM suburb_bridge
GROUP BY 4
HAVING count(suburb_name) > 1
UNION ALL
SELECT 'fact_listing_monthly', 'listing_lga_dim_id', 'relationships', listing_lga_dim_id, count(*)
FROM fact_listing_monthly
ANTI JOIN dim_lga ON lga_dim_id = listing_lga_dim_id
GROUP BY 4
