WITH areas AS (
    SELECT lga_code, lga_name, sum(revenue_active)::DECIMAL(20, 2) AS revenue,
        count(DISTINCT listing_id) FILTER (active_flag) AS active_listings,
        100 * revenue / nullif(active_listings, 0) AS cents
    FROM described_facts
    WHERE recent AND listing_lga_dim_id <> '-1'
    GROUP BY 1, 2
), ranks AS (
    SELECT lga_code,
        row_number() OVER (ORDER BY cents DESC, lga_code)::INTEGER AS rank_from_top,
        row_number() OVER (ORDER BY cents, lga_code)::INTEGER AS rank_from_bottom
    FROM areas
    WHERE active_listings > 50
)
SELECT lga_code, lga_name, revenue, active_listings,
    (round(cents) / 100)::DECIMAL(20, 2) AS rev_per_active_listing, rank_from_top, rank_from_bottom
FROM areas
LEFT JOIN ranks USING (lga_code)
