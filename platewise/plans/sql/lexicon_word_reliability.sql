-- How often each valence word points the way the stars do.
-- uses: valence_words, rating_labels
SELECT word, count(*) AS uses, count(*) FILTER (sign(contribution) = label_id - 1) AS with_stars,
       with_stars / uses AS agreement
FROM valence_words JOIN rating_labels USING (review_id)
WHERE true_label <> 'Neutral'
GROUP BY word
