WITH choices AS (
    SELECT listing_id, active_flag, revenue_active,
        unnest(['month', 'listing_neighbourhood', 'host_neighbourhood_lga',
            'property_type', 'room_type', 'accommodates']) AS filter_name,
        unnest([fact_month::VARCHAR, listing_neighbourhood, host_neighbourhood_lga,
            property_type, room_type, accommodates::VARCHAR]) AS filter_value
    FROM described_facts
)
SELECT filter_name, filter_value, count(DISTINCT listing_id) FILTER (active_flag) AS active_listings,
    sum(revenue_active)::DECIMAL(20, 2) AS estimated_revenue
FROM choices
WHERE filter_value IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'all', '', (FROM card_active_listings), (FROM card_estimated_revenue)
