-- Every cell of the six explored tables as text, null if it is missing.
WITH cells AS (
    SELECT 'train_data' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM train_data)
        UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'test_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM test_data)
        UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'add_event', * FROM (SELECT COLUMNS(*)::VARCHAR FROM add_event)
        UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'add_trans', * FROM (SELECT COLUMNS(*)::VARCHAR FROM add_trans)
        UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'offer_metadata', * FROM (SELECT COLUMNS(*)::VARCHAR FROM offer_metadata)
        UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'data_dictionary', * FROM read_dictionary_csv
        UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(*)))
)
SELECT c.table_name, column_name, ordinal_position::BIGINT AS position,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       if(data_type = 'DOUBLE' AND raw LIKE '%nan', NULL, raw) AS value,
       if(data_type = 'VARCHAR', NULL, try_cast(value AS DOUBLE)) AS number
FROM cells c JOIN information_schema.columns s ON s.table_name = c.table_name AND column_name = name
