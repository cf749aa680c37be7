-- Labels from the log against the given ones.
WITH paired AS (
    SELECT label, unnest(['y_by_time', 'y_by_impression']) AS derived_label,
           unnest([y_by_time, y_by_impression]) AS derived
    FROM derive_labels JOIN train_rows USING (id1)
)
SELECT derived_label, count(*) AS row_count, count(*) FILTER (label = 1 AND derived = 1) AS found,
       count(*) FILTER (label > derived) AS missed, count(*) FILTER (label < derived) AS invented,
       avg(label) FILTER (derived = 1) AS "precision", avg(derived) FILTER (label = 1) AS recall
FROM paired
GROUP BY derived_label
