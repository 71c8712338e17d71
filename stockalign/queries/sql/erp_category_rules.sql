SELECT * REPLACE (qty_erp::DOUBLE AS qty_erp) FROM ruled_erp_lines
