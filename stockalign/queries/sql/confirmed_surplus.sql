SELECT
    c.snapshot_date, c.sku, c.lot, c.category, (-c.gap)::DOUBLE AS surplus, min(-r.gap)::DOUBLE AS confirmed
FROM nightly_comparison c
JOIN nightly_comparison r ON r.sku = c.sku AND r.lot IS NOT DISTINCT FROM c.lot AND r.category = c.category
WHERE r.night BETWEEN c.night - 2 AND c.night AND r.status = 'SURPLUS'
GROUP BY c.snapshot_date, c.sku, c.lot, c.category, c.gap
HAVING count(*) = 3
