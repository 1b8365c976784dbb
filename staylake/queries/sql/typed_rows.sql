-- The typed rows of monthly files that name a listing. Of duplicates, a lower `preference` wins.
SELECT * EXCLUDE (raw, price_text, scraped_text, since_text, is_monthly),
    CAST(scraped_date AS TIMESTAMP) AS updated_at,
    dense_rank() OVER (
        PARTITION BY listing_id, scraped_date
        ORDER BY scrape_id DESC NULLS FIRST, host_id DESC NULLS FIRST, host_name DESC NULLS FIRST,
            host_since DESC NULLS FIRST, host_is_superhost DESC,
            host_neighbourhood DESC NULLS FIRST, listing_neighbourhood DESC NULLS FIRST,
            property_type DESC NULLS FIRST, room_type DESC NULLS FIRST,
            accommodates DESC NULLS FIRST, price DESC NULLS FIRST, has_availability DESC,
            availability_30 DESC NULLS FIRST, number_of_reviews DESC NULLS FIRST,
            review_scores_rating DESC NULLS FIRST
    ) AS preference
FROM read_cells
WHERE is_monthly AND listing_id IS NOT NULL
