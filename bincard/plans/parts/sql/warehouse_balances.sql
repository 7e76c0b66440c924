SELECT * FROM location_balances
