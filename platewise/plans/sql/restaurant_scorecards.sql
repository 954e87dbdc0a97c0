-- Stars and lexicon verdicts per dish and restaurant.
-- uses: valence_mentions, polarity_scores
SELECT food, restaurant, count(*) AS reviews_found, avg(rating) AS avg_rating,
       round(avg(valence_score), 9) AS valence_avg,
       count(*) FILTER (valence_label = 'Positive') AS valence_pos,
       count(*) FILTER (valence_label = 'Negative') AS valence_neg,
       round(avg(polarity), 9) AS polarity_avg,
       count(*) FILTER (polarity_label = 'Positive') AS polarity_pos,
       count(*) FILTER (polarity_label = 'Negative') AS polarity_neg
FROM valence_mentions JOIN polarity_scores USING (review_id)
GROUP BY food, restaurant
