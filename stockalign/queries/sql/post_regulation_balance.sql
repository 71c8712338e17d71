SELECT
    sku, lot, category, item_type, COLUMNS('^(qty_wms|stock_total|withdraw_total)$')::DOUBLE,
    (stock_total - withdraw_total)::DOUBLE AS stock_after,
    (gap + withdraw_total)::DOUBLE AS gap_after
FROM regulation
