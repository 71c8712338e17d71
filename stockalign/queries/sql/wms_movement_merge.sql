SELECT * REPLACE (opening_qty::DOUBLE AS opening_qty, qty::DOUBLE AS qty) FROM merged_wms_balances
