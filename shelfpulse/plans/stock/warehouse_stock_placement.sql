-- uses: stock_rows, ledger_rows
WITH stocked AS (
    SELECT item_id, warehouse, sum(qty) AS held FROM stock_rows
    WHERE marketplace = 'alpha' AND dt = DATE '2026-04-12' GROUP BY ALL
), sold AS (
    SELECT item_id, warehouse, sum(qty) AS shipped FROM ledger_rows
    WHERE doc_type = 'sale' AND sale_date BETWEEN DATE '2026-04-06' AND DATE '2026-04-12' GROUP BY ALL
), units AS (
    SELECT item_id, warehouse, greatest(held, 0) AS held, greatest(shipped, 0) AS shipped
    FROM stocked FULL JOIN sold USING (item_id, warehouse) WHERE item_id <> '' AND warehouse <> ''
), shares AS (
    SELECT *, CASE WHEN all_shipped = 0 THEN held ELSE all_held * shipped // all_shipped END AS whole,
           all_held * shipped - whole * all_shipped AS remainder
    FROM units JOIN (SELECT item_id, sum(held) AS all_held, sum(shipped) AS all_shipped FROM units GROUP BY item_id)
        USING (item_id)
), targets AS (
    SELECT *, whole + (row_number() OVER (PARTITION BY item_id ORDER BY remainder DESC, warehouse)
                       <= all_held - sum(whole) OVER (PARTITION BY item_id))::INT AS wanted
    FROM shares
)
SELECT item_id, warehouse, held::BIGINT AS stock_qty, shipped::BIGINT AS sold_units, wanted::BIGINT AS target_qty,
       (held - wanted)::BIGINT AS surplus
FROM targets
