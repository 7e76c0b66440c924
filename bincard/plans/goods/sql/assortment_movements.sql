SELECT strftime(moved_at, '%Y-%m-%d') AS move_day, direction, model, pallet_type, sum(qty) AS qty
FROM counted_pallets WHERE strftime(moved_at, '%Y%m') = '202403'
GROUP BY moved_at, direction, model, pallet_type
