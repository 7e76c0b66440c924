SELECT part_no, cm,
       CASE WHEN status_code = '1' THEN 'OBSOLETE'
            WHEN status_code = '2' THEN 'DEAD STOCK'
            WHEN status_code = '3' AND stop_ymd <> '' AND stop_ymd <= '20240320' THEN 'NOT USE ' || stop_ymd
            ELSE ' ' END AS part_status
FROM master
