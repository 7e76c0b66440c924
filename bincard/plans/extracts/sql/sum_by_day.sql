SELECT strftime(moved_at, '%Y%m%d') AS ymd, company, direction, sum(qty) AS qty FROM pallets GROUP BY ALL
