SELECT sku, lot, quality, item_type, category, COLUMNS('^(gap|withdraw_.*)$')::DOUBLE FROM legacy_regulation
