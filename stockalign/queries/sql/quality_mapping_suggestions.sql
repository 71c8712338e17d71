SELECT
    u.quality, c.category, count(*) AS votes,
    count(*) / sum(count(*)) OVER (PARTITION BY u.quality) AS confidence,
    row_number() OVER (PARTITION BY u.quality ORDER BY count(*) DESC, c.category) = 1 AS suggested
FROM (SELECT sku, lot, quality, sum(qty_wms) AS qty FROM wms_rows WHERE category = 'UNMAPPED' GROUP BY ALL) u
JOIN comparison c ON c.sku = u.sku AND c.lot IS NOT DISTINCT FROM u.lot AND c.gap = -u.qty
WHERE u.qty > 0
GROUP BY u.quality, c.category
