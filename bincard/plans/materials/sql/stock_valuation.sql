WITH RECURSIVE lots AS (
    SELECT *, row_number() OVER (PARTITION BY part_no, cm ORDER BY move_date) AS lot_no,
           sum(bought) OVER (PARTITION BY part_no, cm ORDER BY move_date DESC) - bought AS newer,
           greatest(opening_qty + (SELECT coalesce(sum(change), 0) FROM dated_moves m
                                   WHERE m.part_no = l.part_no AND m.cm = l.cm AND left(m.move_ymd, 6) = l.ym
                                       AND m.move_date < l.move_date), 0) AS held
    FROM (SELECT part_no, cm, move_date, left(move_ymd, 6) AS ym, sum(qty) AS bought,
                 sum(qty::DOUBLE * coalesce(price, standard_cost, 0)) AS paid
          FROM purchases WHERE move_date <= DATE '2024-03-20' GROUP BY ALL) l
    LEFT JOIN key_openings USING (ym, part_no, cm)
),
stocked AS (
    SELECT part_no, cm, balance, coalesce(standard_cost, 0)::DOUBLE AS standard
    FROM stock_today LEFT JOIN standards USING (part_no, cm)
),
averages AS (
    SELECT part_no, cm, 1 AS lot_no, standard AS cost FROM stocked
    UNION ALL
    SELECT part_no, cm, lot_no + 1, (held * cost + paid) / (held + bought)
    FROM averages JOIN lots USING (part_no, cm, lot_no)
)
SELECT part_no, cm, balance,
       coalesce(sum(least(greatest(balance - newer, 0), bought) * paid / bought), 0)
           + greatest(balance - coalesce(sum(bought), 0), 0) * standard AS fifo_value,
       average_cost, greatest(balance, 0) * average_cost AS average_value
FROM stocked
JOIN (SELECT part_no, cm, arg_max(cost, lot_no) AS average_cost FROM averages GROUP BY ALL) USING (part_no, cm)
LEFT JOIN lots USING (part_no, cm)
GROUP BY part_no, cm, balance, standard, average_cost
