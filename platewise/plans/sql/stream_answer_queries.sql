-- The best restaurant for each query.
-- uses: resolve_food_queries, rank_by_valence
SELECT query_id, CASE WHEN food IS NULL THEN 'unknown_food' WHEN size IS NULL THEN 'no_reviews' ELSE 'ok' END AS status,
       food, coalesce(size, 0) AS restaurants_found, restaurant, score
FROM resolve_food_queries
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY food) AS size FROM rank_by_valence QUALIFY rank = 1) USING (food)
