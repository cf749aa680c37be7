-- Rows that fail each input check. A check that does not apply is null and drops out.
WITH counts AS (
    SELECT 'train_data' AS table_name, count(*) AS total_rows, count(*) - count(id2) AS null_id2,
           count(*) - count(read_time(id4)) AS bad_time, count(*) - count(read_key(id3)) AS bad_id3,
           count(*) - count(*) FILTER (read_number(y) IN (0, 1)) AS bad_label,
           NULL::BIGINT AS repeated_key, count(*) - count(DISTINCT t) AS repeated_row
    FROM train_data t
    UNION ALL
    SELECT 'test_data', count(*), count(*) - count(id2), count(*) - count(read_time(id4)),
           count(*) - count(read_key(id3)), NULL, NULL, count(*) - count(DISTINCT t)
    FROM test_data t
    UNION ALL
    SELECT 'add_event', count(*), count(*) - count(id2), count(*) - count(read_time(id4)),
           count(*) - count(read_key(id3)), NULL, NULL, count(*) - count(DISTINCT t)
    FROM add_event t
    UNION ALL
    SELECT 'add_trans', count(*), count(*) - count(id2), count(*) - count(read_time(f370)),
           NULL, NULL, NULL, count(*) - count(DISTINCT t)
    FROM add_trans t
    UNION ALL
    SELECT 'offer_metadata', count(*), NULL, NULL, count(*) - count(read_key(id3)), NULL,
           count(read_key(id3)) - count(DISTINCT read_key(id3)), count(*) - count(DISTINCT t)
    FROM offer_metadata t
    UNION ALL
    SELECT 'submission_template', count(*), NULL, NULL, NULL, NULL,
           count(id1) - count(DISTINCT id1), count(*) - count(DISTINCT t)
    FROM submission_template t
    UNION ALL
    SELECT 'data_dictionary', count(*), NULL, NULL, NULL, NULL, NULL, count(*) - count(DISTINCT t)
    FROM data_dictionary t
)
SELECT table_name, check_name, total_rows, bad_rows, bad_rows = 0 AS passed
FROM counts UNPIVOT (
    bad_rows FOR check_name IN (null_id2, bad_time, bad_id3, bad_label, repeated_key, repeated_row)
)
