SELECT sku, quality, qty::DOUBLE AS qty, lot FROM wms_extract
