SELECT sku, lot, category, item_type, COLUMNS('^stock_(100|150|400)$')::DOUBLE
FROM erp_depot_stocks
WHERE is_reconciled
