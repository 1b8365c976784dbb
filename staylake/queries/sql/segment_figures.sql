-- The monthly figures of both kinds of segment: neighbourhoods and property configurations.
WITH members AS (
    SELECT * EXCLUDE (property_type, room_type, accommodates)
    FROM described_facts WHERE neighbourhood_dim_id <> '-1'
    UNION ALL BY NAME
    SELECT * EXCLUDE (listing_neighbourhood) FROM described_facts WHERE property_dim_id <> '-1'
), totals AS (
    SELECT listing_neighbourhood, property_type, room_type, accommodates, fact_month AS month_year,
        count(DISTINCT listing_id) FILTER (active_flag) AS active,
        count(DISTINCT listing_id) FILTER (NOT active_flag) AS idle,
        count(DISTINCT host_dim_id) AS hosts,
        count(DISTINCT host_dim_id) FILTER (host_is_superhost) AS superhosts,
        list((avg_price * 100)::BIGINT) FILTER (active_flag AND avg_price IS NOT NULL) AS cents,
        list((avg_review_rating * 100)::BIGINT) FILTER (active_flag AND avg_review_rating IS NOT NULL) AS scores,
        sum(total_stays_active) FILTER (active_flag) AS stays,
        sum(revenue_active) FILTER (active_flag) AS revenue
    FROM members
    WHERE host_dim_id <> '-1'
    GROUP BY ALL
), compared AS (
    SELECT *, nullif(lag(active) OVER months, 0) AS was_active, nullif(lag(idle) OVER months, 0) AS was_idle
    FROM totals
    WINDOW months AS (
        PARTITION BY listing_neighbourhood, property_type, room_type, accommodates ORDER BY month_year)
)
SELECT listing_neighbourhood, property_type, room_type, accommodates, month_year,
    (round(10000 * active / (active + idle)) / 100)::DECIMAL(5, 2) AS active_listings_rate,
    (list_min(cents) / 100)::DECIMAL(10, 2) AS min_price,
    (list_max(cents) / 100)::DECIMAL(10, 2) AS max_price,
    (round(list_median(cents)) / 100)::DECIMAL(10, 2) AS median_price,
    (round(list_sum(cents) / len(cents)) / 100)::DECIMAL(10, 2) AS avg_price,
    hosts AS distinct_hosts,
    (round(10000 * superhosts / hosts) / 100)::DECIMAL(5, 2) AS superhost_rate,
    (round(list_sum(scores) / len(scores)) / 100)::DECIMAL(5, 2) AS avg_review_scores_rating,
    (round(10000 * (active - was_active) / was_active) / 100)::DECIMAL(18, 2) AS pct_change_active,
    (round(10000 * (idle - was_idle) / was_idle) / 100)::DECIMAL(18, 2) AS pct_change_inactive,
    stays::BIGINT AS total_stays,
    if(active = 0, 0, round(100 * revenue / active) / 100)::DECIMAL(14, 2)
        AS avg_estimated_revenue_per_active_listing
FROM compared
