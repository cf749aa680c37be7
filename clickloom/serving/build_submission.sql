-- The scores that the template asks for, or all of them if it is empty.
SELECT id1, score AS predicted_ctr FROM test_rows JOIN submission_template USING (id1)
WHERE id1 != ''
UNION ALL
SELECT id1, score FROM test_rows WHERE NOT EXISTS (FROM submission_template)
