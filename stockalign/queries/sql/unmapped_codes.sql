SELECT source, depot, code, count(*) AS row_count, count(DISTINCT sku) AS sku_count, sum(qty)::DOUBLE AS qty
FROM (
    SELECT 'erp' AS source, depot, loc AS code, sku, qty_erp AS qty, category FROM ruled_erp_lines
    UNION ALL SELECT 'wms', NULL, quality, sku, qty_wms, category FROM wms_rows
)
WHERE category = 'UNMAPPED'
GROUP BY source, depot, code
