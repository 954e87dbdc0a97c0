-- The dishes whose terms each review contains.
-- uses: load_food_keywords
SELECT review_id, food, restaurant, count(*)::INT AS terms_found
FROM (SELECT review_id, restaurant, lower(review) AS text FROM reviews) JOIN load_food_keywords ON contains(text, term)
GROUP BY ALL
