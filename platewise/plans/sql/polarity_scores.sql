-- Each review's mean polarity and subjectivity, and its label.
-- uses: unrounded_phrases, rating_labels
SELECT *, CASE WHEN polarity > 0.05 THEN 'Positive' WHEN polarity < -0.05 THEN 'Negative' ELSE 'Neutral' END
              AS polarity_label
FROM (
    SELECT review_id, true_label, coalesce(round(avg(polarity), 9), 0) AS polarity,
           coalesce(round(avg(subjectivity), 9), 0) AS subjectivity
    FROM rating_labels LEFT JOIN unrounded_phrases USING (review_id)
    GROUP BY review_id, true_label
)
