-- The latest fifth of the dated training candidates is held out.
WITH numbered AS (
    SELECT shown_at, row_number() OVER (ORDER BY shown_at) AS place, count(*) OVER () AS n
    FROM train_rows WHERE shown_at IS NOT NULL
), cut AS (
    SELECT id1, shown_at AS impression_time,
           (SELECT shown_at FROM numbered WHERE place = (4 * n + 4) // 5) AS cutoff
    FROM train_rows
)
SELECT *, CASE WHEN impression_time > cutoff THEN 'valid'
               WHEN impression_time <= cutoff THEN 'train' ELSE 'undated' END AS fold
FROM cut
