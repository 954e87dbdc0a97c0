-- The words and word pairs of each cleaned review.
-- uses: clean_words
WITH words AS (
    SELECT review_id, word, lead(word) OVER (PARTITION BY review_id ORDER BY position) AS follower
    FROM clean_words
    WHERE length(word) > 1
)
SELECT review_id, word AS term, 1 AS term_words, count(*) AS n FROM words GROUP BY ALL
UNION ALL
SELECT review_id, word || ' ' || follower, 2, count(*) FROM words WHERE follower IS NOT NULL GROUP BY ALL
