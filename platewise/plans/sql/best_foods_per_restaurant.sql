-- Each restaurant's three best dishes.
-- uses: rank_by_valence
SELECT restaurant,
       row_number() OVER (PARTITION BY restaurant ORDER BY score DESC, reviews_found DESC, food)::INT AS choice,
       food, score, reviews_found, rank AS rank_for_food
FROM rank_by_valence
QUALIFY choice <= 3
