WITH presence AS (
    SELECT listing_id, fact_month, list(fact_month) OVER (PARTITION BY listing_id) AS months
    FROM listing_month_measures
), counts AS (
    SELECT fact_month, count(*) AS listings,
        count(*) FILTER (fact_month = list_min(months)) AS new_listings,
        count(*) FILTER (list_contains(months, (fact_month - INTERVAL 1 MONTH)::DATE)) AS retained_listings,
        count(*) FILTER (NOT list_contains(months, (fact_month + INTERVAL 1 MONTH)::DATE)) AS leaving
    FROM presence
    GROUP BY 1
)
SELECT c.* EXCLUDE (leaving), c.listings - c.new_listings - c.retained_listings AS returned_listings,
    coalesce(p.leaving, 0) AS lost_listings
FROM counts AS c
LEFT JOIN counts AS p ON p.fact_month + INTERVAL 1 MONTH = c.fact_month
