WITH worst AS (SELECT sku, lot FROM reconciliation WHERE lot IS NOT NULL ORDER BY gap, sku, lot LIMIT 1),
reported AS (
    SELECT 'audit_match_detail' AS report, sku, lot, qty_wms, stock_400 FROM match_detail
    UNION ALL SELECT 'audit_depot_nonzero', sku, lot, qty_wms, stock_400 FROM audit_depot_nonzero
    UNION ALL SELECT 'audit_erp_only_keys', sku, lot, NULL, stock_400 FROM erp_only_keys
    UNION ALL SELECT 'lots_missing_in_wms', NULL, lot, NULL, NULL FROM lots_missing_in_wms
    UNION ALL SELECT 'trace_lot', sku, lot, qty_wms, stock_400 FROM trace_rows SEMI JOIN worst USING (lot)
    UNION ALL SELECT 'trace_sku', sku, lot, qty_wms, stock_400 FROM trace_rows SEMI JOIN worst USING (sku)
)
SELECT
    name AS report, count(reported.report) AS row_count,
    count(DISTINCT sku) AS sku_count, count(DISTINCT lot) AS lot_count,
    coalesce(sum(qty_wms::DECIMAL(38, 6)), 0)::DOUBLE AS qty_wms,
    coalesce(sum(stock_400::DECIMAL(38, 6)), 0)::DOUBLE AS stock_400
FROM unnest([
    'audit_match_detail', 'audit_depot_nonzero', 'audit_erp_only_keys', 'lots_missing_in_wms', 'trace_lot', 'trace_sku'
]) AS names(name)
LEFT JOIN reported ON reported.report = name
GROUP BY name
