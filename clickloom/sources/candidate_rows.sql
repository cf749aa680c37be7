-- The candidates of both splits.
SELECT 'train' AS split, * FROM train_rows
UNION ALL BY NAME
SELECT 'test' AS split, * FROM test_rows
