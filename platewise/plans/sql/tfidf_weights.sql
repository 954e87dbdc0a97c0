-- Each review's unit-length TF-IDF vector.
-- uses: ngram_counts, top_vocabulary
SELECT review_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY review_id)) AS weight
FROM ngram_counts JOIN top_vocabulary USING (term)
