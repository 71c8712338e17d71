SELECT
    n.sku, n.category, count(*) AS merged_lots,
    (n.qty_wms + sum(k.qty_wms))::DOUBLE AS qty_wms, (n.qty_erp + sum(k.qty_erp))::DOUBLE AS qty_erp,
    (n.gap + sum(k.gap))::DOUBLE AS gap,
    (abs(n.gap) + sum(abs(k.gap)) - abs(n.gap + sum(k.gap)))::DOUBLE AS explained
FROM comparison n JOIN comparison k ON k.sku = n.sku AND k.category = n.category AND k.status <> n.status
WHERE n.lot IS NULL AND k.lot IS NOT NULL AND k.status IN ('ERP_ONLY', 'WMS_ONLY')
GROUP BY n.sku, n.category, n.qty_wms, n.qty_erp, n.gap
