-- The ranking after adding ten reviews of the dish's mean to each restaurant.
-- uses: valence_mentions, rank_by_valence
WITH adjusted AS (
    SELECT food, restaurant, round(5 * ((sum(valence_score) + 10 * prior) / (count(*) + 10) + 1), 9) AS adjusted_score
    FROM (SELECT *, avg(valence_score) OVER (PARTITION BY food) AS prior FROM valence_mentions)
    GROUP BY food, restaurant, prior
)
SELECT food, restaurant, row_number() OVER (PARTITION BY food ORDER BY adjusted_score DESC, restaurant)::INT AS rank,
       plain.rank AS plain_rank, reviews_found, adjusted_score
FROM adjusted JOIN rank_by_valence AS plain USING (food, restaurant)
