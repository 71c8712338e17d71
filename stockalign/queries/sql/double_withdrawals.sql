SELECT item, depot, loc, lot, withdrawn, sum(units)::BIGINT AS manual_units, count(DISTINCT file_name) AS manual_files
FROM (SELECT DISTINCT item, depot, loc, lot, file_name, units FROM checked_uploads WHERE units > 0)
JOIN (SELECT ITNO, WHLO, WHSL, BANO, sum(STQI)::BIGINT AS withdrawn FROM records WHERE STQI > 0 GROUP BY ALL)
    ON ITNO = item AND WHLO = depot AND WHSL = loc AND BANO = coalesce(lot, '')
GROUP BY item, depot, loc, lot, withdrawn
