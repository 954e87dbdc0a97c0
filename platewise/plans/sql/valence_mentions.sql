-- Each mention at a named restaurant, with its review and valence.
-- uses: tag_food_mentions, valence_scores
SELECT * FROM tag_food_mentions JOIN reviews USING (review_id, restaurant) JOIN valence_scores USING (review_id)
