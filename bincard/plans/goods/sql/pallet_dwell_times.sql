WITH moves AS (SELECT * FROM counted_pallets WHERE moved_at IS NOT NULL AND pallet_no <> '')
SELECT o.pallet_no, o.model, o.moved_at AS out_at, max(i.moved_at) AS in_at,
       (epoch_us(o.moved_at) - epoch_us(max(i.moved_at))) // 1000000 AS dwell_seconds
FROM moves o
LEFT JOIN moves i ON i.direction = 'IN' AND i.pallet_no = o.pallet_no AND i.model = o.model
    AND i.moved_at <= o.moved_at
WHERE o.direction = 'OUT'
GROUP BY o.pallet_no, o.model, o.moved_at
