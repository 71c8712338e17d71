WITH listed(table_name, column_names) AS (VALUES
    ('erp_location', ['item', 'depot', 'loc', 'lot', 'qty']),
    ('erp_alias', ['item', 'alias_type', 'alias_qualifier', 'alias_sku']),
    ('erp_item', ['item', 'item_type']),
    ('erp_po', ['depot', 'po']),
    ('wms_unit', ['activity', 'site', 'stock_type', 'sku', 'quality', 'lot', 'qty'])
), stored(table_name, row_values) AS (
    SELECT 'erp_location', [item, depot, loc, lot, qty::VARCHAR] FROM erp_location
    UNION ALL SELECT 'erp_alias', [item, alias_type::VARCHAR, alias_qualifier, alias_sku] FROM erp_alias
    UNION ALL SELECT 'erp_item', [item, item_type] FROM erp_item
    UNION ALL SELECT 'erp_po', [depot, po] FROM erp_po
    UNION ALL SELECT 'wms_unit', [activity, site, stock_type, sku, quality, lot, qty::VARCHAR] FROM wms_unit
), cells AS (
    SELECT table_name, unnest(column_names) AS column_name, unnest(row_values) AS cell,
           row_values IS NOT NULL AS is_row
    FROM listed LEFT JOIN stored USING (table_name)
)
SELECT
    table_name, column_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND cell IS NULL) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, blanks) <> cell) END AS padded_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, blanks) IN placeholders) END AS placeholder_count,
    CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM (SELECT *, column_name NOT IN ('qty', 'alias_type') AS is_text FROM cells) CROSS JOIN cleaning
GROUP BY table_name, column_name, is_text
