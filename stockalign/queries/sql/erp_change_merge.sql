SELECT * REPLACE (qty::DOUBLE AS qty) FROM merged_erp_positions
