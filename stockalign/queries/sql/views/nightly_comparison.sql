SELECT
    snapshot_date, night, sku, lot, category,
    coalesce(sum(r.qty_wms), 0) AS qty_wms,
    coalesce(sum(r.qty_erp), 0) AS qty_erp,
    coalesce(sum(r.qty_wms), 0) - coalesce(sum(r.qty_erp), 0) AS gap,
    CASE WHEN count(r.qty_wms) = 0 THEN 'ERP_ONLY' WHEN count(r.qty_erp) = 0 THEN 'WMS_ONLY'
         WHEN gap < 0 THEN 'SURPLUS' WHEN gap > 0 THEN 'SHORTAGE' ELSE 'BALANCED' END AS status
FROM (
    SELECT * FROM archived_wms_rows
    UNION ALL BY NAME SELECT * FROM archived_erp_lines WHERE depot IN ('100', '150', '200', '400')
) r
JOIN nights USING (snapshot_date)
GROUP BY snapshot_date, night, sku, lot, category
