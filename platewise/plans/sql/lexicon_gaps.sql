-- The words that no list knows, with the stars they go with.
-- uses: review_tokens, rating_labels
SELECT token AS word, count(*) AS n,
       count(*) FILTER (true_label = 'Negative') AS negative,
       count(*) FILTER (true_label = 'Neutral') AS neutral,
       count(*) FILTER (true_label = 'Positive') AS positive,
       (positive - negative) / nullif(negative + neutral + positive, 0) AS lean
FROM (SELECT DISTINCT review_id, token FROM review_tokens) JOIN rating_labels USING (review_id)
WHERE regexp_full_match(token, '\p{L}+')
  AND token NOT IN (
      SELECT word FROM stop_words UNION SELECT word FROM valence_lexicon UNION SELECT word FROM rule_words
  )
GROUP BY token
