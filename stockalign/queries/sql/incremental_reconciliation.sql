-- Over the stock as it is after both feeds.
SELECT sku, lot, quality, item_type, category, COLUMNS('^(qty_.*|stock_.*|gap)$')::DOUBLE FROM reconciliation
