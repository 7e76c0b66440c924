WITH moved AS (
    SELECT strftime(received_at, '%Y%m') AS ym, from_site, to_site, trim(line.model, ' ') AS model,
           line.qty AS qty
    FROM (SELECT *, unnest(transfer_lines) AS line FROM completed_transfers)
    WHERE received_at IS NOT NULL AND from_site <> to_site AND line.model IS NOT NULL AND line.qty IS NOT NULL
)
SELECT ym, site, model, sum(gained) AS in_qty, sum(lost) AS out_qty, sum(gained) - sum(lost) AS net_qty
FROM (SELECT ym, to_site AS site, model, qty AS gained, 0 AS lost FROM moved
      UNION ALL SELECT ym, from_site, model, 0, qty FROM moved)
GROUP BY ALL
