SELECT
    sku_erp, sku, lot, depot, category, qty_erp::DOUBLE AS qty_erp,
    if(lot IS NULL, 'NO_MATCH_NO_LOT', 'NO_MATCH_WITH_LOT') AS residual_reason
FROM erp_lines e
ANTI JOIN wms_rows w ON w.sku = e.sku AND w.lot IS NOT DISTINCT FROM e.lot
