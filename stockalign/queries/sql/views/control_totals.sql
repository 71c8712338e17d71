WITH stored AS (
    SELECT 'erp_extraction' AS dataset, sku, lot, qty_erp AS amount FROM erp_lines
    UNION ALL SELECT 'erp_preprocessing', sku, lot, qty_erp FROM flagged_erp_lines
    UNION ALL SELECT 'wms_extraction', sku, lot, qty_wms FROM wms_rows
    UNION ALL SELECT 'wms_preprocessing', sku, lot, qty_wms FROM wms_rows
    UNION ALL SELECT 'stock_reconciliation', sku, lot, gap FROM reconciliation
    UNION ALL SELECT 'erp_residuals', sku, lot, qty_erp FROM residual_lines
)
SELECT
    dataset,
    count(sku) AS row_count,
    count(DISTINCT sku) AS sku_count,
    count(sku) - count(lot) AS lotless_rows,
    coalesce(sum(amount), 0)::DOUBLE AS control_total
FROM unnest([
    'erp_extraction', 'wms_extraction', 'erp_preprocessing', 'wms_preprocessing',
    'stock_reconciliation', 'erp_residuals'
]) AS datasets(dataset)
LEFT JOIN stored USING (dataset)
GROUP BY dataset
