-- CSV keeps every value, but cannot tell empty text from null.
SELECT nullif(column_name, '') AS column_name, nullif(description, '') AS description,
       nullif(declared_type, '') AS declared_type
FROM data_dictionary
