-- Each review's tokens as one string.
-- uses: review_tokens
SELECT review_id, coalesce(string_agg(token, ' ' ORDER BY position), '') AS tokens, count(token)::INT AS token_count
FROM reviews LEFT JOIN review_tokens USING (review_id)
GROUP BY review_id
