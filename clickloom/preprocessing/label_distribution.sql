-- Each raw label value with its share and the integer it becomes.
SELECT y, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       coalesce(try_cast(trunc(read_number(y)) AS BIGINT), 0) AS coerced,
       row_number() OVER (ORDER BY count(*) DESC, y) AS position
FROM train_data
WHERE y IS NOT NULL
GROUP BY y
