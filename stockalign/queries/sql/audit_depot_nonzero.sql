SELECT sku, lot, quality, category, qty_wms::DOUBLE AS qty_wms, item_type, COLUMNS('^stock_')::DOUBLE
FROM match_detail
WHERE lot IS NOT NULL AND stock_400 IS DISTINCT FROM 0
