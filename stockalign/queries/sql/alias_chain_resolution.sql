WITH RECURSIVE successors AS (
    SELECT item, min(alias_sku) AS successor FROM alias_links WHERE alias_sku <> item GROUP BY item
), resolved(item, final_sku, hops) AS (
    SELECT item, successor, 1 FROM successors WHERE successor NOT IN (SELECT item FROM successors)
    UNION ALL
    SELECT s.item, r.final_sku, r.hops + 1 FROM resolved r JOIN successors s ON s.successor = r.item
)
SELECT item, successor, final_sku, hops, if(hops IS NULL, 'LOOP', 'RESOLVED') AS status
FROM successors LEFT JOIN resolved USING (item)
