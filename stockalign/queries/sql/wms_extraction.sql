SELECT sku, lot, quality, qty_wms::DOUBLE AS qty_wms FROM wms_rows
