-- Queries against well-reviewed restaurants, per dish.
-- uses: asked_foods, rank_by_valence
WITH demand AS (
    SELECT food, count(query_id) AS queries, count(DISTINCT user_id) AS users
    FROM food_keywords LEFT JOIN asked_foods USING (food)
    GROUP BY food
)
SELECT food, queries, users, count(restaurant) AS restaurants_found,
       count(*) FILTER (score_band = 'high') AS good_restaurants,
       queries / nullif(good_restaurants, 0) AS queries_per_good
FROM demand LEFT JOIN rank_by_valence USING (food)
GROUP BY food, queries, users
