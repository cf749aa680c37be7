-- Medians and modes over the joined training rows.
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies
    FROM (
        SELECT offer_ctr, user_ctr, f376, day_of_week::DOUBLE AS day_of_week,
               hour_of_day::DOUBLE AS hour_of_day
        FROM build_features WHERE split = 'train'
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, if(column_name IN ('day_of_week', 'hour_of_day'), 'mode', 'median') AS strategy,
       if(strategy = 'mode', first(value ORDER BY copies DESC, value), median(value)) AS fill_value,
       count(value) AS known_rows, count(*) - count(value) AS null_rows
FROM cells
GROUP BY column_name
