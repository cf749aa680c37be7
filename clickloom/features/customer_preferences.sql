-- Each customer's commonest category and industry; the smallest wins a tie.
WITH categories AS (
    SELECT id2, category, count(category) AS n FROM transaction_rows GROUP BY id2, category
    QUALIFY row_number() OVER (PARTITION BY id2 ORDER BY n DESC, category) = 1
), industries AS (
    SELECT id2, industry, count(industry) AS n FROM transaction_rows GROUP BY id2, industry
    QUALIFY row_number() OVER (PARTITION BY id2 ORDER BY n DESC, industry) = 1
)
SELECT id2, category AS most_freq_category, c.n AS category_count,
       industry AS most_freq_industry, i.n AS industry_count
FROM categories c JOIN industries i USING (id2)
