SELECT
    100 AS CONO, depot AS WHLO, sku_erp AS ITNO, category AS WHSL, coalesce(lot, '') AS BANO,
    floor(take)::BIGINT AS STQI, 2 AS STAG, 'ECART' AS BREM, 'X01' AS RSCD
FROM allocation
