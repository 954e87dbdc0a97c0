-- The label that each review's stars give.
-- uses: label_codes
SELECT review_id, label AS true_label, label_id
FROM reviews
LEFT JOIN label_codes ON label_id = CASE WHEN rating >= 4 THEN 2 WHEN rating = 3 THEN 1 WHEN rating < 3 THEN 0 END
