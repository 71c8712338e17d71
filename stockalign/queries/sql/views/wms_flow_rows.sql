-- Rows with a lot stay as they are; lotless rows are summed.
SELECT sku, lot, quality, category, qty_wms FROM wms_rows WHERE lot IS NOT NULL
UNION ALL
SELECT sku, NULL, NULL, category, sum(qty_wms) FROM wms_rows WHERE lot IS NULL GROUP BY sku, category
