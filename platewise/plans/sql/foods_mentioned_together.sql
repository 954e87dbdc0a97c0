-- The pairs of dishes that share reviews.
-- uses: tag_food_mentions
WITH counted AS (SELECT review_id, food, count(*) OVER (PARTITION BY food) AS size FROM tag_food_mentions)
SELECT a.food AS food_a, b.food AS food_b, count(*) AS together, a.size AS reviews_a, b.size AS reviews_b,
       count(*) * (SELECT count(*) FROM reviews) / (a.size * b.size) AS lift
FROM counted a JOIN counted b ON a.review_id = b.review_id AND a.food < b.food
GROUP BY a.food, b.food, a.size, b.size
