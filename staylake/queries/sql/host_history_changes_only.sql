WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY valid_from) - row_number() OVER (
        PARTITION BY host_id, host_name, host_since, host_is_superhost, host_neighbourhood
        ORDER BY valid_from) AS run
    FROM dim_host
)
SELECT host_id, min(valid_from) AS valid_from, last(valid_to ORDER BY valid_from) AS valid_to,
    host_name, host_since, host_is_superhost, host_neighbourhood, count(*)::INTEGER AS versions
FROM numbered
GROUP BY host_id, host_name, host_since, host_is_superhost, host_neighbourhood, run
