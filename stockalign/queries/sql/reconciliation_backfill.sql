SELECT snapshot_date, sku, lot, category, COLUMNS('^(qty_.*|gap)$')::DOUBLE, status FROM nightly_comparison
