WITH counts (relation, row_count, minimum_rows) AS (
    SELECT 'raw_listings', count(*), 1::BIGINT FROM read_cells WHERE is_monthly
    UNION ALL SELECT 'listings_clean', count(*), NULL FROM listings_clean
    UNION ALL SELECT 'fact_listing_monthly', count(*), 1 FROM fact_listing_monthly
    UNION ALL SELECT 'dim_host', count(*), NULL FROM dim_host
    UNION ALL SELECT 'dim_property', count(*), NULL FROM dim_property
    UNION ALL SELECT 'mart_host_lga', count(*), 1 FROM mart_host_lga
    UNION ALL SELECT 'mart_listing_neighbourhood', count(*), NULL FROM mart_listing_neighbourhood
    UNION ALL SELECT 'mart_property_type', count(*), NULL FROM mart_property_type
)
SELECT *, (row_count < minimum_rows) IS NOT TRUE AS passed FROM counts
