SELECT part_no, cm, balance FROM run_balances WHERE day = DATE '2024-03-20'
