-- The measures of every listing-month, as they stood just after each monthly file.
WITH nights AS (
    SELECT *, has_availability::BIGINT * (30 - coalesce(availability_30, 0)::BIGINT) AS stays
    FROM clean_after_each_file
    WHERE scraped_date IS NOT NULL
)
SELECT file_no, listing_id, date_trunc('month', scraped_date)::DATE AS fact_month,
    min(updated_at) AS anchor_ts,
    max(has_availability) AS active_flag,
    TRY_CAST(round(100 * sum(price) / count(price)) / 100 AS DECIMAL(10, 2)) AS avg_price,
    TRY_CAST(round(100 * sum(review_scores_rating) / count(review_scores_rating)) / 100
        AS DECIMAL(5, 2)) AS avg_review_rating,
    sum(stays)::BIGINT AS total_stays_active,
    TRY_CAST(coalesce(sum(stays * price), 0) AS DECIMAL(12, 2)) AS revenue_active,
    max(COLUMNS(['host_id', 'property_type', 'room_type', 'accommodates'])),
    max(listing_neighbourhood) AS listing_neighbourhood,
    max(host_neighbourhood) AS host_neighbourhood
FROM nights
GROUP BY ALL
