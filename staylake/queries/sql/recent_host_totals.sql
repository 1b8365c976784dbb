-- The last twelve months per host, taking a host both as a version and as an account.
WITH held AS (
    SELECT 'version' AS host_is, host_dim_id AS host, * FROM described_facts
    UNION ALL
    SELECT 'account', host_id::VARCHAR, * FROM described_facts WHERE host_dim_id <> '-1'
)
SELECT host_is,
    count(DISTINCT listing_id) FILTER (active_flag) AS active_listings,
    count(DISTINCT listing_id) FILTER (active_flag AND listing_lga_dim_id <> '-1') AS located_listings,
    count(DISTINCT lga_code) FILTER (active_flag) AS areas,
    sum(revenue_active) FILTER (listing_lga_dim_id <> '-1') AS revenue,
    max(lga_code) AS lga_code, max(lga_name) AS lga_name
FROM held
WHERE recent
GROUP BY host_is, host
