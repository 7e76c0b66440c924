SELECT ledger, warehouse, sum(qty) AS qty FROM movements GROUP BY ALL
