WITH priced AS (SELECT * FROM listing_month_measures WHERE avg_price IS NOT NULL)
SELECT m.listing_id, m.fact_month, p.fact_month AS previous_month, p.avg_price AS previous_price, m.avg_price,
    (round(10000 * (100 * (m.avg_price - p.avg_price))::BIGINT / nullif(100 * p.avg_price, 0)) / 100)::DECIMAL(18, 2)
        AS pct_change
FROM priced AS m
ASOF JOIN priced AS p ON p.listing_id = m.listing_id AND m.fact_month > p.fact_month
WHERE m.avg_price <> p.avg_price
