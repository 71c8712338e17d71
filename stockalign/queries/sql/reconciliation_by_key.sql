SELECT sku, lot, category, item_type, COLUMNS('^(qty_.*|stock_.*|gap)$')::DOUBLE FROM key_reconciliation
