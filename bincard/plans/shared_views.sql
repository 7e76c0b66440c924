-- The views that every SQL definition may use, for the standard run (DuckDB dialect).
WITH

-- The source tables without their padding.
movements AS (
    SELECT *, CASE WHEN regexp_full_match(move_ymd, '[0-9]{8}') AND move_ymd >= '0001'
                   THEN try_strptime(move_ymd, '%Y%m%d')::DATE END AS move_date
    FROM (SELECT slip_no, trim(COLUMNS(['ledger', 'part_no', 'cm', 'warehouse', 'move_ymd']), ' '), qty,
                 trim(reject_flag, ' ') AS reject_flag, posted_at
          FROM part_movements)
),
openings AS (SELECT trim(COLUMNS(* EXCLUDE (opening_qty)), ' '), opening_qty FROM part_openings),
master AS (SELECT trim(COLUMNS(*), ' ') FROM part_master),
units AS (SELECT trim(COLUMNS(*), ' ') FROM part_units),
shares AS (SELECT trim(COLUMNS(* EXCLUDE (ratio)), ' '), ratio FROM supplier_shares),
model_master AS (SELECT trim(COLUMNS(*), ' ') FROM models),
goods_book AS (SELECT trim(COLUMNS(['company', 'ym', 'site', 'model']), ' '), COLUMNS('_qty$')
               FROM stock_balance),
pallets AS (SELECT trim(COLUMNS(* EXCLUDE (moved_at, qty)), ' '), moved_at, qty FROM assortments),
headers AS (SELECT trim(COLUMNS(['invoice_no', 'order_no', 'company']), ' '), COLUMNS('_at$')
            FROM delivery_headers),
lines AS (SELECT trim(COLUMNS('(_no|book|model|_type|_flag)$'), ' '), COLUMNS('(qty|_at)$')
          FROM delivery_lines),
loads AS (SELECT trim(COLUMNS('_no$'), ' '), loaded_at FROM delivery_loads),
site_moves AS (
    SELECT trim(COLUMNS(* EXCLUDE (received_at, transfer_lines)), ' '), received_at, transfer_lines
    FROM transfers
),

-- Every day of the first quarter of 2024.
days AS (
    SELECT day::DATE AS day, strftime(day, '%Y%m%d') AS ymd, strftime(day, '%Y%m') AS ym
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS series(day)
),

-- Components as the stock jobs see them: every opening row counts, and days compare as text.
keyed_moves AS (
    SELECT *, CASE ledger WHEN 'RECEIPT' THEN qty WHEN 'ISSUE' THEN -qty END AS change
    FROM movements WHERE part_no <> '' AND cm IS NOT NULL
),
month_moves AS (SELECT * FROM keyed_moves WHERE move_ymd BETWEEN '20240301' AND '20240320'),
listed AS (SELECT * FROM openings WHERE book = 'TOTAL' AND ym = '202403' AND cm IS NOT NULL),
rejects AS (SELECT part_no, cm, opening_qty AS reject_opening FROM openings
            WHERE book = 'REJECT' AND ym = '202403'),
month_totals AS (
    SELECT part_no, cm,
           sum(qty) FILTER (ledger = 'RECEIPT') AS received,
           sum(qty) FILTER (ledger = 'ISSUE') AS issued,
           -sum(qty) FILTER (ledger = 'ISSUE' AND reject_flag = 'R') AS rejects_in,
           -sum(qty) FILTER (ledger = 'RECEIPT' AND qty < 0) AS rejects_out
    FROM month_moves GROUP BY ALL
),
run_balances AS (
    SELECT d.day, d.ymd, d.ym, o.part_no, o.cm, o.division, o.opening_qty + coalesce(m.change, 0) AS balance
    FROM days d
    JOIN openings o ON o.ym = d.ym AND o.book = 'TOTAL' AND o.cm IS NOT NULL
    LEFT JOIN (
        SELECT day, part_no, cm, sum(change) AS change
        FROM days JOIN keyed_moves ON left(move_ymd, 6) = ym AND move_ymd BETWEEN ym || '01' AND ymd
        GROUP BY ALL
    ) m ON m.day = d.day AND m.part_no = o.part_no AND m.cm = o.cm
),
run_inventories AS (
    SELECT day, coalesce(part_no, '') AS part_no, cm, max(balance) AS balance,
           max(whole) FILTER (balance <> 0) AS inventory, max(whole) AS inventory_with_zeros
    FROM (SELECT *, CASE WHEN balance = floor(balance) THEN coalesce(try_cast(balance AS INT), 0)
              ELSE 0 END AS whole
          FROM run_balances WHERE balance IS NOT NULL)
    GROUP BY ALL
),
location_balances AS (
    SELECT part_no, cm, warehouse, opening_qty,
           coalesce(received, 0) AS received_qty, coalesce(issued, 0) AS issued_qty,
           opening_qty + coalesce(received, 0) - coalesce(issued, 0) AS balance
    FROM openings LEFT JOIN (
        SELECT part_no, cm, warehouse, sum(qty) FILTER (ledger = 'RECEIPT') AS received,
               sum(qty) FILTER (ledger IN ('ISSUE', 'EXTRA')) AS issued
        FROM month_moves GROUP BY ALL
    ) USING (part_no, cm, warehouse)
    WHERE book = 'WAREHOUSE' AND ym = '202403' AND part_no <> '' AND cm IS NOT NULL
),
warehouse_columns AS (
    SELECT part_no, cm, sum(balance) FILTER (warehouse = 'QC') AS qc,
           sum(balance) FILTER (warehouse = 'W1') AS wh1, sum(balance) FILTER (warehouse = 'W2') AS wh2,
           sum(balance) FILTER (warehouse = 'W3') AS wh3, sum(balance) FILTER (warehouse = 'WA') AS wha,
           sum(balance) FILTER (warehouse = 'WB') AS whb, sum(balance) FILTER (warehouse = 'WC') AS whc,
           sum(balance) FILTER (warehouse = 'WD') AS whd, sum(balance) FILTER (warehouse = 'WE') AS whe
    FROM location_balances GROUP BY ALL
),
valid_units AS (SELECT * FROM units
                WHERE start_ymd <= '20240301' AND end_ymd > '20240320' AND version_flag <> '2'),
daily_vendors AS (
    SELECT day, division, part_no, first(vendor_code ORDER BY ratio DESC, vendor_code) AS vendor_code
    FROM days JOIN shares ON start_ymd <= ymd AND ymd < end_ymd
    WHERE ratio IS NOT NULL AND vendor_code IS NOT NULL GROUP BY ALL
),
main_vendors AS (SELECT * EXCLUDE (day) FROM daily_vendors WHERE day = DATE '2024-03-20'),
vendor_names AS (SELECT division, vendor_code, min(vendor_abbr) AS vendor_abbr FROM shares GROUP BY ALL),
part_snapshots AS (
    SELECT b.day AS stock_date, coalesce(b.part_no, '') AS part_no, b.cm,
           coalesce(v.vendor_code, '') AS vendor_code,
           coalesce(b.balance, 0)::DOUBLE AS stock, '999' AS revision,
           TIMESTAMP '2024-03-20 06:00:00' AS inserted_at
    FROM run_balances b
    LEFT JOIN daily_vendors v ON v.day = b.day AND v.division = b.division AND v.part_no = b.part_no
    LEFT JOIN openings r ON r.book = 'REJECT' AND r.ym = b.ym AND r.part_no = b.part_no AND r.cm = b.cm
    LEFT JOIN master m ON m.part_no = b.part_no AND m.cm = b.cm
    LEFT JOIN units u
        ON u.part_no = b.part_no AND u.start_ymd <= b.ym || '01' AND u.end_ymd > b.ymd
            AND u.version_flag <> '2'
),

-- Components as the analyses see them: one opening per key and month, and real days only.
dated_moves AS (SELECT * FROM keyed_moves WHERE qty IS NOT NULL AND move_date IS NOT NULL),
usage AS (
    SELECT * FROM dated_moves
    WHERE ledger = 'ISSUE' AND qty > 0 AND move_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
key_openings AS (
    SELECT ym, part_no, cm, max(opening_qty) AS opening_qty, min(division) AS division
    FROM openings WHERE book = 'TOTAL' AND part_no <> '' AND cm IS NOT NULL GROUP BY ALL
),
daily_balances AS (
    SELECT day, ym, part_no, cm, division, opening_qty + coalesce(change, 0) AS balance
    FROM days JOIN key_openings USING (ym)
    LEFT JOIN (
        SELECT day, part_no, cm, sum(change) AS change
        FROM days JOIN dated_moves ON left(move_ymd, 6) = ym AND move_date <= day GROUP BY ALL
    ) USING (day, part_no, cm)
    WHERE opening_qty IS NOT NULL
),
stock_today AS (SELECT * FROM daily_balances WHERE day = DATE '2024-03-20'),

-- Costs, and the bill of materials. A model is an item without a cm.
standards AS (
    SELECT trim(part_no, ' ') AS part_no, trim(cm, ' ') AS cm, max(unit_cost) AS standard_cost
    FROM standard_costs WHERE unit_cost >= 0 GROUP BY ALL
),
purchases AS (
    SELECT * FROM dated_moves
    LEFT JOIN (
        SELECT slip_no, trim(part_no, ' ') AS part_no, trim(cm, ' ') AS cm,
               first(unit_price ORDER BY priced_at DESC NULLS LAST, unit_price DESC) AS price
        FROM receipt_prices WHERE unit_price >= 0 GROUP BY ALL
    ) USING (slip_no, part_no, cm)
    LEFT JOIN standards USING (part_no, cm)
    WHERE ledger = 'RECEIPT' AND qty > 0
),
bill AS (
    SELECT {'name': parent, 'cm': if(parent_kind = 'PART', parent_cm, NULL)} AS item,
           {'name': part_no, 'cm': cm} AS component, qty, start_ymd, end_ymd
    FROM (SELECT trim(COLUMNS(* EXCLUDE (qty)), ' '), qty FROM bill_of_materials)
    WHERE (parent_kind = 'MODEL' OR parent_kind = 'PART' AND parent_cm IS NOT NULL)
        AND parent <> '' AND part_no <> '' AND cm IS NOT NULL AND qty > 0
),
bill_today AS (SELECT * FROM bill WHERE start_ymd <= '20240320' AND '20240320' < end_ymd),
contained AS (
    WITH RECURSIVE chains AS (
        SELECT item, component FROM bill_today
        UNION SELECT c.item, b.component FROM chains c JOIN bill_today b ON b.item = c.component
    )
    FROM chains
),
sound_bill AS (
    SELECT b.* FROM bill_today b ANTI JOIN contained c ON c.item = b.component AND c.component = b.item
),
bill_paths AS (
    WITH RECURSIVE paths AS (
        SELECT item, component, qty::DOUBLE AS qty, 1 AS level FROM sound_bill
        UNION ALL
        SELECT p.item, b.component, sum(p.qty * b.qty), level + 1
        FROM paths p JOIN sound_bill b ON b.item = p.component GROUP BY ALL
    )
    SELECT *, NOT EXISTS (FROM sound_bill b WHERE b.item = paths.component) AS is_leaf FROM paths
),

-- Finished goods.
product_rows AS (
    SELECT DISTINCT model_code, model, model_type FROM model_master
    WHERE status = 'ACTIVE' AND length(model_type) >= 3 AND model_type NOT IN ('PACKING', 'SPECIAL')
),
products AS (
    SELECT model, min(model_type) AS model_type, left(min(model_type), 3) AS factory
    FROM product_rows WHERE model IS NOT NULL GROUP BY model
),
site_book AS (SELECT * FROM goods_book WHERE company = 'MAIN' AND site IN ('HQ', 'DC')),
counted_pallets AS (SELECT * FROM pallets
                    WHERE company = 'MAIN' AND model IS NOT NULL AND pallet_no IS NOT NULL),
items AS (SELECT * FROM lines WHERE book = 'ITEM'),
details AS (SELECT * FROM lines WHERE book = 'DETAIL'),
timed_loads AS (SELECT * FROM loads
                WHERE invoice_no IS NOT NULL AND order_no IS NOT NULL AND loaded_at IS NOT NULL),
first_loads AS (SELECT invoice_no, order_no, min(loaded_at) AS first_loaded_at FROM timed_loads GROUP BY ALL),
deliveries AS (
    SELECT invoice_no, order_no, min(delivery_at) AS due_at, min(delivery_at)::DATE AS due_date FROM headers
    WHERE company = 'MAIN' AND invoice_no IS NOT NULL AND order_no IS NOT NULL AND delivery_at IS NOT NULL
    GROUP BY ALL
),
shipments AS (
    SELECT ym, load_date, invoice_no, order_no, model, sum(picked_qty) AS picked_qty
    FROM (SELECT invoice_no, order_no, strftime(loaded_at, '%Y%m') AS ym, min(loaded_at)::DATE AS load_date
          FROM timed_loads GROUP BY ALL)
    JOIN details USING (invoice_no, order_no) GROUP BY ALL
),
goods_entries AS (
    SELECT ym, DATE '0001-01-01' AS since, model, sum(opening_qty) AS change FROM site_book GROUP BY ALL
    UNION ALL
    SELECT strftime(moved_at, '%Y%m'), moved_at::DATE, model,
           sum(CASE direction WHEN 'IN' THEN qty ELSE -qty END)
    FROM counted_pallets WHERE direction IN ('IN', 'OUT') GROUP BY moved_at, direction, model, pallet_type
    UNION ALL
    SELECT ym, load_date, model, -picked_qty FROM shipments
),
goods_levels AS (
    SELECT day, model, coalesce(sum(change), 0) AS known, bool_or(change IS NULL) AS incomplete
    FROM days JOIN goods_entries USING (ym) WHERE since <= day GROUP BY ALL
),
goods_today AS (SELECT model, known FROM goods_levels WHERE day = DATE '2024-03-20'),
daily_goods AS (
    SELECT day, ymd, coalesce(model, '') AS model,
           CASE WHEN incomplete THEN NULL ELSE coalesce(known, 0) END AS inventory
    FROM (SELECT * FROM days, product_rows) LEFT JOIN goods_levels USING (day, model)
),
goods_snapshots AS (
    SELECT ymd, model, inventory, TIMESTAMP '2024-03-20 06:00:00' AS created_at, 'BATCH' AS created_by
    FROM daily_goods WHERE inventory IS NOT NULL
),
completed_transfers AS (SELECT * FROM site_moves
                        WHERE transfer_status = 'Transfered' AND receive_status = 'Received')
