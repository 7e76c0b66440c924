SELECT transfer_no, from_site, to_site, CASE WHEN from_site = 'HQ' THEN 'OUT' ELSE 'IN' END AS direction
FROM site_moves
