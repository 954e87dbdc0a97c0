-- The 500 most frequent terms with their idf.
-- uses: ngram_counts
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, review_count,
       ln((1 + (SELECT count(*) FROM reviews)) / (1 + review_count)) + 1 AS idf
FROM (
    SELECT term, sum(n)::BIGINT AS total_count, count(*) AS review_count
    FROM ngram_counts
    GROUP BY term
    ORDER BY total_count DESC, term
    LIMIT 500
)
