SELECT if(lot IS NULL, 'no_lot', 'with_lot') AS lot_mode, sku, lot, category, item_type, COLUMNS('^stock_')::DOUBLE
FROM erp_only_keys
