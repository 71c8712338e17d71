SELECT
    WHLO AS depot, (place - 1) // 250 + 1 AS batch_no, count(*) AS records, sum(STQI)::BIGINT AS units,
    arg_min(ITNO, place) AS first_item, arg_max(ITNO, place) AS last_item
FROM (SELECT *, row_number() OVER (PARTITION BY WHLO ORDER BY ITNO, WHSL, BANO, STQI) AS place FROM records)
GROUP BY ALL
