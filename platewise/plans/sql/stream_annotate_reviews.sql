-- Each review's star label, cleaned text and lexicon scores.
-- uses: clean_reviews, valence_scores, polarity_scores
SELECT review_id, true_label, clean_review, valence_score, valence_label, polarity, subjectivity, polarity_label
FROM clean_reviews JOIN valence_scores USING (review_id) JOIN polarity_scores USING (review_id)
