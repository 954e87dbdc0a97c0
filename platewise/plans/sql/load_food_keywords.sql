-- The distinct, stripped, non-empty terms of each dish.
SELECT food, term, food_order, count(*) OVER (PARTITION BY term) AS foods_with_term
FROM (
    SELECT DISTINCT food, food_order, regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS term
    FROM (SELECT food, food_order, unnest(terms) AS raw FROM food_keywords)
)
WHERE term <> ''
