-- The searches that get no recommendation.
-- uses: asked_foods, tag_food_mentions
SELECT normalized, if(food IS NULL, 'unknown_food', 'no_reviews') AS status, food, count(*) AS queries,
       count(DISTINCT user_id) AS users, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM asked_foods ANTI JOIN (SELECT food FROM tag_food_mentions WHERE restaurant IS NOT NULL) USING (food)
GROUP BY normalized, food
