SELECT * REPLACE (if(source = 'erp_only' AND lot IS NULL, 'erp_only_lotless', source) AS source)
FROM trace_rows
WHERE sku = 'W00000000'
