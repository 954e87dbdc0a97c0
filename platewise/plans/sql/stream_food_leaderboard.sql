-- The three best restaurants for each dish.
-- uses: rank_by_valence
SELECT food, rank, restaurant, reviews_found, score FROM rank_by_valence WHERE rank <= 3
