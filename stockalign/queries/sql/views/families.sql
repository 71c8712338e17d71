-- Each code keeps taking over its neighbours' smallest label until none changes.
WITH RECURSIVE edges AS (
    SELECT item AS code, alias_sku AS other FROM alias_links UNION SELECT alias_sku, item FROM alias_links
), labels(code, family) USING KEY (code) AS (
    SELECT DISTINCT code, code FROM edges
    UNION ALL
    SELECT e.other, min(changed.family)
    FROM labels changed
    JOIN edges e ON e.code = changed.code
    JOIN recurring.labels known ON known.code = e.other
    WHERE changed.family < known.family
    GROUP BY e.other
)
SELECT * FROM labels
