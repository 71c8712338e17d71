SELECT sku, lot, quality, item_type, category, COLUMNS('^(qty_.*|stock_.*|gap)$')::DOUBLE
FROM reconciliation
WHERE lot IS NULL
