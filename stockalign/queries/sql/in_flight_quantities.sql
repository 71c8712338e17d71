WITH dated AS (
    SELECT *, timezone('UTC', moved_at)::DATE AS moved_on, (
        SELECT timezone('UTC', min(changed_at))::DATE FROM erp_change c WHERE c.movement_id = m.movement_id
    ) AS posted_on
    FROM movements m
)
SELECT
    business_day, sku, category,
    count(*) AS movement_count, sum(qty)::DOUBLE AS net_qty, min(moved_at) AS oldest_moved_at
FROM (SELECT DISTINCT moved_on AS business_day FROM dated)
JOIN dated ON moved_on <= business_day AND (posted_on IS NULL OR posted_on > business_day)
GROUP BY ALL
