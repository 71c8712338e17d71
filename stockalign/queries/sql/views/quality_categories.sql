SELECT * FROM (VALUES
    ('STD', 'STOCK'), ('CAT', 'NDISP'), ('QUA', 'NDISP'), ('REC', 'NDISP'),
    ('RET', 'NDISP'), ('BLO', 'DES'), ('DEF', 'DEF'), ('DES', 'DES')
) AS mapping(code, mapped_category)
