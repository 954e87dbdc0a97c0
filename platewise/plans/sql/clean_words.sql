-- The alphabetic non-stop tokens in base form.
-- uses: review_tokens
SELECT review_id, position, coalesce(lemma, token) AS word
FROM review_tokens LEFT JOIN lemmas ON token = lemmas.word
WHERE regexp_full_match(token, '\p{L}+') AND token NOT IN (SELECT word FROM stop_words)
