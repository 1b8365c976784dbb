SELECT date_trunc('month', valid_from)::DATE AS month, count(*) AS versions,
    count(*) FILTER (version_no = 1) AS new_hosts,
    count(*) FILTER (previous_is_superhost < host_is_superhost) AS gained,
    count(*) FILTER (previous_is_superhost > host_is_superhost) AS lost,
    count(*) FILTER (previous_is_superhost AND host_is_superhost) AS kept,
    count(*) FILTER (upper(regexp_replace(previous_neighbourhood, '[[:space:]]+', ' ', 'g'))
        <> upper(regexp_replace(host_neighbourhood, '[[:space:]]+', ' ', 'g'))) AS moved
FROM host_history_current_previous
GROUP BY 1
