-- The reviews whose stars contradict both lexicon models.
-- uses: valence_scores, polarity_scores
SELECT review_id, restaurant, rating, true_label, valence_score, polarity, review
FROM reviews JOIN valence_scores USING (review_id) JOIN polarity_scores USING (review_id)
WHERE valence_label = polarity_label
  AND (true_label = 'Positive' AND valence_label = 'Negative' OR true_label = 'Negative' AND valence_label = 'Positive')
