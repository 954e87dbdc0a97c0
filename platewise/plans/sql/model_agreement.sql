-- Cohen's kappa between the stars and the two lexicon models.
-- uses: valence_scores, polarity_scores
WITH verdicts AS (
    SELECT unnest([true_label, true_label, valence_label]) AS a,
           unnest([valence_label, polarity_label, polarity_label]) AS b, unnest([1, 2, 3]) AS pair
    FROM valence_scores JOIN polarity_scores USING (review_id)
)
SELECT rater_a, rater_b, count(a) AS n, avg((a = b)::INT) AS agreement,
       avg((a = 'Negative')::INT) * avg((b = 'Negative')::INT)
           + avg((a = 'Neutral')::INT) * avg((b = 'Neutral')::INT)
           + avg((a = 'Positive')::INT) * avg((b = 'Positive')::INT) AS chance,
       (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM (VALUES (1, 'stars', 'valence'), (2, 'stars', 'polarity'), (3, 'valence', 'polarity')) AS p(pair, rater_a, rater_b)
LEFT JOIN (SELECT * FROM verdicts WHERE a IS NOT NULL) USING (pair)
GROUP BY rater_a, rater_b
