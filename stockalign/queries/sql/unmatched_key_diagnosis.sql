SELECT
    sku, lot, category, status, gap::DOUBLE AS gap,
    CASE WHEN status = 'WMS_ONLY' AND EXISTS (
             SELECT 1 FROM erp_lines e
             WHERE e.sku = k.sku AND e.lot IS NOT DISTINCT FROM k.lot AND e.category = k.category
         ) THEN 'OTHER_DEPOT'
         WHEN EXISTS (
             SELECT 1 FROM comparison c
             WHERE c.sku = k.sku AND c.status <> k.status AND c.lot IS NOT DISTINCT FROM k.lot
         ) THEN 'OTHER_CATEGORY'
         WHEN EXISTS (
             SELECT 1 FROM comparison c WHERE c.sku = k.sku AND c.status <> k.status AND c.category = k.category
         ) THEN 'OTHER_LOT'
         WHEN EXISTS (SELECT 1 FROM comparison c WHERE c.sku = k.sku AND c.status <> k.status) THEN 'SKU_ONLY'
         ELSE 'UNKNOWN_SKU' END AS cause
FROM comparison k
WHERE status IN ('ERP_ONLY', 'WMS_ONLY')
