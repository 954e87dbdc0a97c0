-- The negative reviews that mention pie.
-- uses: tag_food_mentions
SELECT review_id, restaurant, rating, review
FROM reviews
WHERE rating < 3 AND review_id IN (SELECT review_id FROM tag_food_mentions WHERE food = 'pie')
