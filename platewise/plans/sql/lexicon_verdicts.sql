-- One row per labelled review and lexicon model.
-- uses: rating_labels, valence_scores, polarity_scores
SELECT review_id, model, true_label AS actual, predicted, score
FROM (
    SELECT review_id, 'valence' AS model, valence_label AS predicted, valence_score AS score FROM valence_scores
    UNION ALL
    SELECT review_id, 'polarity', polarity_label, polarity FROM polarity_scores
)
JOIN rating_labels USING (review_id)
WHERE true_label IS NOT NULL
