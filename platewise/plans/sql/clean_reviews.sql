-- Each review's cleaned words as one string.
-- uses: clean_words
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY position), '') AS clean_review, count(word)::INT AS word_count
FROM reviews LEFT JOIN clean_words USING (review_id)
GROUP BY review_id
