SELECT sku, lot, category, item_type, COLUMNS('^(qty_.*|stock_.*|gap|surplus|withdraw_.*)$')::DOUBLE
FROM regulation
