-- The raw columns that have gaps.
SELECT table_name, column_name, missing_count, missing_percent
FROM column_profile
WHERE missing_count > 0
