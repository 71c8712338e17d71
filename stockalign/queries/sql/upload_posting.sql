WITH RECURSIVE lines AS (
    SELECT
        u.line_id, u.units, b.qty AS opening,
        dense_rank() OVER (ORDER BY u.item, u.depot, u.loc, u.lot) AS position_no,
        row_number() OVER (PARTITION BY u.item, u.depot, u.loc, u.lot ORDER BY uploaded_at, line_id) AS turn,
        row_number() OVER (
            PARTITION BY u.item, u.depot, u.loc, u.lot, file_name, units ORDER BY uploaded_at, line_id
        ) > 1 AS is_repeat
    FROM checked_uploads u
    LEFT JOIN stock_book b
        ON b.item = u.item AND b.depot = u.depot AND b.loc = u.loc AND b.lot IS NOT DISTINCT FROM u.lot
    WHERE u.status = 'VALID'
), handled(position_no, turn, line_id, units, outcome, balance) AS (
    SELECT position_no, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, opening FROM lines WHERE turn = 1
    UNION ALL
    SELECT
        l.position_no, l.turn, l.line_id, l.units,
        CASE WHEN h.balance IS NULL THEN 'NO_POSITION' WHEN l.is_repeat THEN 'REPEATED'
             WHEN l.units > h.balance THEN 'REFUSED' ELSE 'POSTED' END AS decision,
        if(decision = 'POSTED', h.balance - l.units, h.balance)
    FROM handled h JOIN lines l ON l.position_no = h.position_no AND l.turn = h.turn + 1
)
SELECT line_id, units, outcome, balance::DOUBLE AS balance_after FROM handled WHERE turn > 0
