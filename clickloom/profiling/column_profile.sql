-- Type, missing cells, key cardinality and epoch unit per raw column.
SELECT table_name, column_name, position, data_type, count(*) AS row_count,
       count(*) - count(value) AS missing_count, 100 * missing_count / row_count AS missing_percent,
       if(position <= 5 AND table_name != 'data_dictionary', count(DISTINCT value), NULL)
           AS distinct_count,
       CASE WHEN min(number) > 1000000000 THEN
           CASE WHEN max(number) <= 9223372036 THEN 's'
                WHEN max(number) <= 9223372036854 THEN 'ms' ELSE 'none' END
       END AS epoch_unit
FROM raw_cells
GROUP BY table_name, column_name, position, data_type
