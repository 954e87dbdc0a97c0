-- The searches whose longest contained term belongs to another dish than the one they got.
-- uses: resolve_food_queries, load_food_keywords
SELECT normalized, asked.food, queries, terms.food AS better_food, term AS better_term
FROM (SELECT normalized, food, count(*) AS queries FROM resolve_food_queries WHERE tier = 2 GROUP BY ALL) AS asked
JOIN load_food_keywords AS terms ON contains(normalized, term)
QUALIFY terms.food <> asked.food AND row_number() OVER (
    PARTITION BY normalized ORDER BY length(term) DESC, terms.food <> asked.food, food_order, term
) = 1
