-- All dishes with the reviews and restaurants that mention them.
-- uses: tag_food_mentions
SELECT food, row_number() OVER (ORDER BY food)::INT AS position, count(review_id) AS reviews_found,
       count(DISTINCT restaurant) AS restaurants_found
FROM food_keywords LEFT JOIN tag_food_mentions USING (food)
GROUP BY food
