SELECT fact_month, key_name, count(*) AS fact_rows, count(*) FILTER (member = '-1') AS unresolved_rows,
    (round(10000 * unresolved_rows / fact_rows) / 100)::DECIMAL(5, 2) AS unresolved_pct,
    coalesce(sum(revenue_active) FILTER (member = '-1'), 0)::DECIMAL(20, 2) AS unresolved_revenue
FROM fact_listing_monthly UNPIVOT (member FOR key_name IN (COLUMNS('_dim_id$')))
GROUP BY 1, 2
