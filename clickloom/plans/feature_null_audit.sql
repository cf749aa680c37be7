-- Missing cells of every raw and engineered feature, before and after filling.
WITH raw AS (
    SELECT 'train' AS split, id1, COLUMNS('^f\d+$') FROM train_data
    UNION ALL
    SELECT 'test', id1, COLUMNS('^f\d+$') FROM test_data
), versions AS (
    SELECT 'before' AS stage, * EXCLUDE (id1, id2, id3)
    FROM build_features JOIN raw USING (split, id1)
    UNION ALL
    SELECT 'after', * EXCLUDE (id1, id2, id3, id6) FROM filled_features JOIN raw USING (split, id1)
), cells AS (
    SELECT stage, split, column_name, if(cell[1] = 'VARCHAR', 'text', 'number') AS kind,
           cell[2] IS NULL OR (kind = 'number' AND cell[2] LIKE '%nan') AS missing
    FROM (
        SELECT stage, split,
               [typeof(COLUMNS(* EXCLUDE (stage, split))),
                COLUMNS(* EXCLUDE (stage, split))::VARCHAR]
        FROM versions
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (stage, split))))
)
SELECT split, column_name, kind, count(*) FILTER (stage = 'before') AS row_count,
       count(*) FILTER (stage = 'before' AND missing) AS missing_before,
       row_count - missing_before AS non_missing,
       count(*) FILTER (stage = 'after' AND missing) AS missing_after
FROM cells
GROUP BY split, column_name, kind
