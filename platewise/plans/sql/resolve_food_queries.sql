-- The dish that each typed query asks for.
-- uses: load_food_keywords
WITH asked AS (
    SELECT DISTINCT query_id,
           lower(regexp_replace(query_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS normalized
    FROM food_queries
), texts AS (
    SELECT DISTINCT normalized FROM asked
), matches AS (
    SELECT normalized, food, food_order, 1 AS tier FROM texts JOIN food_keywords ON normalized = food
    UNION ALL
    SELECT normalized, food, food_order, 2
    FROM texts JOIN load_food_keywords ON contains(term, normalized) OR contains(normalized, term)
    UNION ALL
    SELECT normalized, food, food_order, 3
    FROM texts JOIN food_keywords ON contains(food, normalized) OR contains(normalized, food)
)
SELECT query_id, normalized, food, tier
FROM asked LEFT JOIN matches USING (normalized)
WHERE normalized NOT IN ('', 'quit', 'exit', 'q')
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY tier, food_order) = 1
