SELECT sku, lot, category, depot, line_rank, sku_erp, COLUMNS('^(qty_erp|demand|take)$')::DOUBLE FROM allocation
