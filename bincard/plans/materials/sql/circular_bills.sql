SELECT a.item.name AS part_no, a.item.cm AS cm, min(a.component).name AS loop_part_no,
       min(a.component).cm AS loop_cm, count(*) AS loop_size,
       (SELECT count(*) FROM contained m WHERE m.item.cm IS NULL AND m.component = a.item) AS models_affected
FROM contained a JOIN contained b ON b.item = a.component AND b.component = a.item
GROUP BY a.item
