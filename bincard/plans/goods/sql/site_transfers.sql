SELECT strftime(received_at, '%Y%m%d') AS received_ymd,
       CASE WHEN len(transfer_lines) > 0 THEN transfer_no END AS transfer_no,
       trim(line.model, ' ') AS model, trim(line.pallet_type, ' ') AS pallet_type, line.qty AS qty, from_site,
       to_site,
       CASE WHEN from_site = 'HQ' THEN 'OUT' ELSE 'IN' END AS direction
FROM (SELECT *, unnest(CASE WHEN len(transfer_lines) > 0 THEN transfer_lines ELSE [NULL] END) AS line
      FROM completed_transfers
      WHERE 'HQ' IN (from_site, to_site) AND strftime(received_at, '%Y%m') = '202403')
ORDER BY received_at
