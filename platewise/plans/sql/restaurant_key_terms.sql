-- The ten heaviest terms of each restaurant.
-- uses: tfidf_weights
SELECT restaurant, row_number() OVER (PARTITION BY restaurant ORDER BY mean_weight DESC, term)::INT AS position,
       term, mean_weight
FROM (
    SELECT restaurant, term, round(sum(weight) / size, 9) AS mean_weight
    FROM (SELECT review_id, restaurant, count(*) OVER (PARTITION BY restaurant) AS size FROM reviews)
    JOIN tfidf_weights USING (review_id)
    WHERE restaurant IS NOT NULL
    GROUP BY restaurant, term, size
)
QUALIFY position <= 10
