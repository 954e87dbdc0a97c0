-- Each review's valence score and label.
-- uses: valence_words
WITH sums AS (
    SELECT review_id, round(sum(contribution), 9) AS total FROM valence_words GROUP BY review_id
), stressed AS (
    SELECT review_id,
           length(review) - length(replace(review, '!', '')) AS exclamations,
           length(review) - length(replace(review, '?', '')) AS questions,
           0.292 * least(exclamations, 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS emphasis,
           coalesce(total + sign(total) * emphasis, 0) AS s
    FROM reviews LEFT JOIN sums USING (review_id)
)
SELECT review_id, round(s / sqrt(s * s + 15), 4) AS valence_score,
       CASE WHEN valence_score >= 0.05 THEN 'Positive' WHEN valence_score <= -0.05 THEN 'Negative' ELSE 'Neutral' END
           AS valence_label
FROM stressed
