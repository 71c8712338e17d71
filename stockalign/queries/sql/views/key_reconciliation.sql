SELECT
    w.sku, w.lot, w.category, e.item_type, w.qty_wms,
    coalesce(e.stock_100, 0) AS stock_100,
    coalesce(e.stock_150, 0) AS stock_150,
    coalesce(e.stock_200, 0) AS stock_200,
    coalesce(e.stock_400, 0) AS stock_400,
    coalesce(e.stock_100 + e.stock_150 + e.stock_200 + e.stock_400, 0) AS stock_total,
    w.qty_wms - stock_total AS gap
FROM regulated_keys w
LEFT JOIN erp_depot_stocks e
    ON e.sku = w.sku AND e.lot IS NOT DISTINCT FROM w.lot AND e.category = w.category AND e.is_regulated
