SELECT
    item, depot, loc, lot, qty::DOUBLE AS qty_before, coalesce(sum(STQI), 0)::BIGINT AS withdrawn,
    (qty - withdrawn)::DOUBLE AS qty_after, withdrawn > 0 AND qty < withdrawn AS overdrawn
FROM stock_book
LEFT JOIN records ON ITNO = item AND WHLO = depot AND WHSL = loc AND BANO = coalesce(lot, '')
GROUP BY item, depot, loc, lot, qty
