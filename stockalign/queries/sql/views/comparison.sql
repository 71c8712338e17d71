WITH w AS (SELECT sku, lot, category, sum(qty_wms) AS qty FROM wms_rows GROUP BY ALL),
e AS (
    SELECT sku, lot, category, sum(qty_erp) AS qty FROM erp_lines
    WHERE depot IN ('100', '150', '200', '400') GROUP BY ALL
)
SELECT
    coalesce(w.sku, e.sku) AS sku, coalesce(w.lot, e.lot) AS lot, coalesce(w.category, e.category) AS category,
    coalesce(w.qty, 0) AS qty_wms, coalesce(e.qty, 0) AS qty_erp, qty_wms - qty_erp AS gap,
    CASE WHEN w.qty IS NULL THEN 'ERP_ONLY' WHEN e.qty IS NULL THEN 'WMS_ONLY'
         WHEN gap < 0 THEN 'SURPLUS' WHEN gap > 0 THEN 'SHORTAGE' ELSE 'BALANCED' END AS status
FROM w FULL JOIN e ON e.sku = w.sku AND e.lot IS NOT DISTINCT FROM w.lot AND e.category = w.category
