SELECT
    row_number() OVER (ORDER BY site NULLS FIRST, sku NULLS FIRST, quality NULLS FIRST, lot NULLS FIRST) AS line_no,
    site, sku, quality, lot, qty::DOUBLE AS qty
FROM wms_extract
