WITH leaders AS (
    SELECT listing_neighbourhood
    FROM described_facts
    WHERE recent AND neighbourhood_dim_id <> '-1'
    GROUP BY 1
    ORDER BY 100 * sum(revenue_active) / nullif(count(DISTINCT listing_id) FILTER (active_flag), 0)
        DESC NULLS LAST, 1
    LIMIT 5
), stays AS (
    SELECT listing_neighbourhood, property_type, room_type, accommodates,
        sum(total_stays_active)::BIGINT AS predicted_highest_stays
    FROM described_facts
    JOIN leaders USING (listing_neighbourhood)
    WHERE recent AND property_dim_id <> '-1'
    GROUP BY ALL
)
SELECT DISTINCT ON (listing_neighbourhood) *
FROM stays
ORDER BY predicted_highest_stays DESC, property_type, room_type, accommodates
