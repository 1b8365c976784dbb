SELECT lga_name, count(*) AS total_single_hosts,
    count(*) FILTER (revenue >= 12 * median_mortgage_repay_monthly) AS hosts_covering_mortgage,
    (round(10000 * hosts_covering_mortgage / total_single_hosts) / 100)::DECIMAL(5, 2) AS pct_covering
FROM recent_host_totals
JOIN area_numbers USING (lga_code)
JOIN median_numbers USING (area)
WHERE host_is = 'version' AND active_listings = 1
GROUP BY 1
