-- Each readable quantity text of the archives with its value.
SELECT qty AS text, try_cast(trim(qty, blanks) AS DECIMAL(18, 6)) AS amount
FROM (SELECT qty FROM erp_snapshot UNION SELECT qty FROM wms_snapshot) CROSS JOIN cleaning
WHERE regexp_full_match(trim(qty, blanks), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
