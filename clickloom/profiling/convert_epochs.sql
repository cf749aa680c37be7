-- The days that each converted epoch column covers.
WITH times AS (
    SELECT table_name, column_name, epoch_unit AS unit, if(unit = 's', 1000000, 1000) AS scale,
           make_timestamp(
               floor(number)::BIGINT * scale + round((number - floor(number)) * scale)::BIGINT
           ) AS t
    FROM raw_cells JOIN column_profile USING (table_name, column_name)
    WHERE epoch_unit IN ('s', 'ms') AND number IS NOT NULL
)
SELECT table_name, column_name, t::DATE AS day, unit, count(*) AS row_count,
       min(t) AS first_time, max(t) AS last_time
FROM times
GROUP BY ALL
