-- Size and completeness per raw table.
SELECT table_name, max(row_count) AS row_count, count(*) AS column_count,
       count(*) FILTER (data_type = 'string') AS text_columns,
       sum(missing_count)::BIGINT AS missing_cells
FROM column_profile
GROUP BY table_name
