WITH results (table_name, column_name, test_name, failures) AS (
    SELECT 'listings_clean', 'listing_id', 'not_null', count(*) - count(listing_id)
    FROM listings_clean
    UNION ALL SELECT 'listings_clean', 'updated_at', 'not_null', count(*) - count(updated_at)
    FROM listings_clean
    UNION ALL SELECT 'fact_listing_monthly', 'listing_id', 'not_null', count(*) - count(listing_id)
    FROM fact_listing_monthly
    UNION ALL SELECT 'fact_listing_monthly', 'fact_month', 'not_null', count(*) - count(fact_month)
    FROM fact_listing_monthly
    UNION ALL SELECT 'mart_host_lga', 'host_neighbourhood_lga', 'not_null', count(*) - count(host_neighbourhood_lga)
    FROM mart_host_lga
    UNION ALL SELECT 'mart_host_lga', 'month_year', 'not_null', count(*) - count(month_year)
    FROM mart_host_lga
    UNION ALL SELECT 'mart_listing_neighbourhood', 'listing_neighbourhood', 'not_null', count(*) - count(listing_neighbourhood)
    FROM mart_listing_neighbourhood
    UNION ALL SELECT 'mart_listing_neighbourhood', 'month_year', 'not_null', count(*) - count(month_year)
    FROM mart_listing_neighbourhood
    UNION ALL SELECT 'mart_property_type', 'property_type', 'not_null', count(*) - count(property_type)
    FROM mart_property_type
    UNION ALL SELECT 'mart_property_type', 'room_type', 'not_null', count(*) - count(room_type)
    FROM mart_property_type
    UNION ALL SELECT 'mart_property_type', 'month_year', 'not_null', count(*) - count(month_year)
    FROM mart_property_type
    UNION ALL SELECT 'host_current', 'host_id', 'not_null', count(*) - count(host_id)
    FROM host_current
    UNION ALL SELECT 'host_current', 'host_id', 'unique', count(v)
    FROM (SELECT host_id AS v FROM host_current GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_lga', 'lga_code', 'not_null', count(*) - count(lga_code)
    FROM dim_lga
    UNION ALL SELECT 'dim_lga', 'lga_code', 'unique', count(v)
    FROM (SELECT lga_code AS v FROM dim_lga GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_lga', 'lga_dim_id', 'not_null', count(*) - count(lga_dim_id)
    FROM dim_lga
    UNION ALL SELECT 'dim_lga', 'lga_dim_id', 'unique', count(v)
    FROM (SELECT lga_dim_id AS v FROM dim_lga GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_host', 'host_dim_id', 'not_null', count(*) - count(host_dim_id)
    FROM dim_host
    UNION ALL SELECT 'dim_host', 'host_dim_id', 'unique', count(v)
    FROM (SELECT host_dim_id AS v FROM dim_host GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_property', 'property_dim_id', 'not_null', count(*) - count(property_dim_id)
    FROM dim_property
    UNION ALL SELECT 'dim_property', 'property_dim_id', 'unique', count(v)
    FROM (SELECT property_dim_id AS v FROM dim_property GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_neighbourhood', 'neighbourhood_dim_id', 'not_null', count(*) - count(neighbourhood_dim_id)
    FROM dim_neighbourhood
    UNION ALL SELECT 'dim_neighbourhood', 'neighbourhood_dim_id', 'unique', count(v)
    FROM (SELECT neighbourhood_dim_id AS v FROM dim_neighbourhood GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'census_population_table', 'lga_code', 'not_null', count(*) - count(lga_code)
    FROM census_population_table
    UNION ALL SELECT 'census_population_table', 'lga_code', 'unique', count(v)
    FROM (SELECT lga_code AS v FROM census_population_table GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'census_medians_table', 'lga_code', 'not_null', count(*) - count(lga_code)
    FROM census_medians_table
    UNION ALL SELECT 'census_medians_table', 'lga_code', 'unique', count(v)
    FROM (SELECT lga_code AS v FROM census_medians_table GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'suburb_bridge', 'lga_code_suburb_name', 'unique', count(v)
    FROM (SELECT lga_code || '-' || suburb_name AS v FROM suburb_bridge GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fact_listing_monthly', 'neighbourhood_dim_id', 'relationships', count(*)
    FROM fact_listing_monthly
    WHERE neighbourhood_dim_id NOT IN (SELECT neighbourhood_dim_id FROM dim_neighbourhood) AND neighbourhood_dim_id <> '-1'
    UNION ALL SELECT 'fact_listing_monthly', 'property_dim_id', 'relationships', count(*)
    FROM fact_listing_monthly
    WHERE property_dim_id NOT IN (SELECT property_dim_id FROM dim_property) AND property_dim_id <> '-1'
    UNION ALL SELECT 'fact_listing_monthly', 'host_dim_id', 'relationships', count(*)
    FROM fact_listing_monthly
    WHERE host_dim_id NOT IN (SELECT host_dim_id FROM dim_host) AND host_dim_id <> '-1'
    UNION ALL SELECT 'fact_listing_monthly', 'listing_lga_dim_id', 'relationships', count(*)
    FROM fact_listing_monthly
    WHERE listing_lga_dim_id NOT IN (SELECT lga_dim_id FROM dim_lga)
    UNION ALL SELECT 'fact_listing_monthly', 'host_lga_dim_id', 'relationships', count(*)
    FROM fact_listing_monthly
    WHERE host_lga_dim_id NOT IN (SELECT lga_dim_id FROM dim_lga) AND host_lga_dim_id <> '-1'
    UNION ALL SELECT 'fact_listing_monthly', 'active_flag', 'accepted_values', count(DISTINCT active_flag)
    FROM fact_listing_monthly WHERE active_flag NOT IN (true, false)
    UNION ALL SELECT 'dim_host', 'host_is_superhost', 'accepted_values', count(DISTINCT host_is_superhost)
    FROM dim_host WHERE host_is_superhost NOT IN (true, false)
)
SELECT *, failures = 0 AS passed FROM results
