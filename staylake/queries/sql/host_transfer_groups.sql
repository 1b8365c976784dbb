WITH RECURSIVE held AS (
    SELECT DISTINCT listing_id, host_id FROM listings_clean WHERE host_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.host_id, b.host_id AS other FROM held AS a JOIN held AS b USING (listing_id)
), reached AS (
    SELECT host_id AS origin, host_id FROM links GROUP BY host_id HAVING min(other) = host_id
    UNION
    SELECT origin, other FROM reached JOIN links USING (host_id) WHERE other > origin
), members AS (
    SELECT host_id, min(origin) AS group_id FROM reached GROUP BY 1
), sizes AS (
    SELECT group_id, count(DISTINCT host_id) AS group_hosts, count(DISTINCT listing_id) AS group_listings
    FROM members
    JOIN held USING (host_id)
    GROUP BY 1
)
SELECT * FROM members JOIN sizes USING (group_id)
