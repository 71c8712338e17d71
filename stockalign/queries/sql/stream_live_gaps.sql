-- Over the stock as it is after both feeds.
SELECT sku, lot, category, COLUMNS('^(qty_.*|gap)$')::DOUBLE, status FROM comparison WHERE gap <> 0
