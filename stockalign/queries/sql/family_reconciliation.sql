SELECT
    coalesce(f.family, code) AS family, category, count(DISTINCT code) AS code_count,
    sum(held)::DOUBLE AS qty_wms, sum(booked)::DOUBLE AS qty_erp, sum(held - booked)::DOUBLE AS gap
FROM (
    SELECT item AS code, loc AS category, 0 AS held, qty AS booked FROM stock_book
    WHERE depot IN ('100', '150', '200', '400')
    UNION ALL SELECT sku, category, qty_wms, 0 FROM wms_rows
)
LEFT JOIN families f USING (code)
GROUP BY coalesce(f.family, code), category
