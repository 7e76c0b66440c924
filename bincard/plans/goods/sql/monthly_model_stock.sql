SELECT ym, model, sum(COLUMNS('_qty$')) FROM site_book WHERE ym = '202403' GROUP BY ALL
