SELECT
    source, sku, sku_erp, lot, depot, category, item_type, quality,
    qty_erp::DOUBLE AS qty_erp, qty_wms::DOUBLE AS qty_wms, in_flagged_depot, is_po_lot,
    stock_100::DOUBLE AS stock_100, stock_150::DOUBLE AS stock_150,
    stock_200::DOUBLE AS stock_200, stock_400::DOUBLE AS stock_400,
    stock_total::DOUBLE AS stock_total, gap::DOUBLE AS gap
FROM (
    SELECT 'erp' AS source, * FROM flagged_erp_lines
    UNION ALL BY NAME SELECT 'wms' AS source, * FROM wms_rows
    UNION ALL BY NAME SELECT 'reconciliation' AS source, * FROM reconciliation
    UNION ALL BY NAME SELECT 'erp_only' AS source, * FROM erp_only_keys
)
