SELECT lot_mode, sku, lot, quality, category, qty_wms::DOUBLE AS qty_wms, item_type, COLUMNS('^stock_')::DOUBLE
FROM match_detail
