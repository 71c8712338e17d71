SELECT
    if(w.lot IS NULL, 'no_lot', 'with_lot') AS lot_mode,
    w.sku, w.lot, w.quality, w.category, w.qty_wms,
    e.item_type, e.stock_100, e.stock_150, e.stock_200, e.stock_400
FROM audited_wms_rows w
LEFT JOIN erp_depot_stocks e ON e.sku = w.sku AND e.lot IS NOT DISTINCT FROM w.lot AND e.category = w.category
