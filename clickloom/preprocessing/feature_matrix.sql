-- The raw features as a list of numbers, with label and class weight.
SELECT split, id1, list(coalesce(value, 0) ORDER BY feature[2:]::INT) AS features, label,
       1 + 49 * label::DOUBLE AS weight
FROM feature_cells JOIN candidate_rows USING (split, id1)
GROUP BY split, id1, label
