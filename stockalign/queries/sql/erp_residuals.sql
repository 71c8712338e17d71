SELECT sku_erp, sku, lot, depot, category, qty_erp::DOUBLE AS qty_erp, residual_reason FROM residual_lines
