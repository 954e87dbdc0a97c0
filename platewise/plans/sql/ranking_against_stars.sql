-- Spearman's correlation between score and stars, per dish.
-- uses: rank_by_valence
WITH ranks AS (
    SELECT food, restaurant, score, avg_rating,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS by_text,
           (rank() OVER by_rating + count(*) OVER by_rating) / 2 AS by_stars
    FROM rank_by_valence
    WHERE avg_rating IS NOT NULL
    WINDOW by_score AS (PARTITION BY food ORDER BY score), by_rating AS (PARTITION BY food ORDER BY avg_rating)
)
SELECT food, count(*) AS restaurants, round(nullif(corr(by_text, by_stars), 'nan'), 9) AS rank_correlation,
       first(restaurant ORDER BY score DESC, restaurant) AS best_by_text,
       first(restaurant ORDER BY avg_rating DESC, restaurant) AS best_by_stars
FROM ranks
GROUP BY food
