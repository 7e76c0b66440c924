WITH known_keys AS (SELECT DISTINCT part_no, cm FROM listed),
orphans AS (
    SELECT part_no, cm, count(*) AS row_count,
           coalesce(sum(CASE ledger WHEN 'RECEIPT' THEN qty ELSE -qty END), 0) AS missed_qty
    FROM movements ANTI JOIN known_keys USING (part_no, cm)
    WHERE ledger IN ('RECEIPT', 'ISSUE') AND part_no <> '' AND move_ymd BETWEEN '20240301' AND '20240320'
    GROUP BY ALL
),
compared AS (
    SELECT o.*, count(k.part_no) AS candidates, min(k.part_no) AS meant_part_no, min(k.cm) AS meant_cm
    FROM orphans o LEFT JOIN known_keys k
        ON upper(k.part_no) = upper(o.part_no) AND (o.cm IS NULL OR upper(k.cm) = upper(o.cm))
    GROUP BY ALL
)
SELECT part_no, cm, row_count, missed_qty,
       CASE WHEN in_master THEN 'add_opening'
            WHEN candidates = 1 THEN 'rekey'
            WHEN candidates > 1 THEN 'choose_key'
            ELSE 'add_part' END AS repair,
       CASE WHEN repair = 'rekey' THEN meant_part_no END AS listed_part_no,
       CASE WHEN repair = 'rekey' THEN meant_cm END AS listed_cm
FROM compared LEFT JOIN (SELECT DISTINCT part_no, cm, true AS in_master FROM master) USING (part_no, cm)
