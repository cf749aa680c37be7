-- The transactions with amounts and times read.
SELECT id2, read_number(f367) AS amount, f368 AS category, id8 AS industry,
       read_time(f370) AS spent_at
FROM add_trans
