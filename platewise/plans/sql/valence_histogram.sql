-- Twelve bins of valence scores per star label, counted in ten-thousandths.
-- uses: rating_labels, valence_scores
WITH steps AS (
    SELECT true_label, round(valence_score * 10000)::BIGINT AS step
    FROM rating_labels JOIN valence_scores USING (review_id)
    WHERE true_label IS NOT NULL
), ranges AS (
    SELECT true_label, if(min(step) = max(step), 5000, 0) AS margin, min(step) - margin AS low,
           max(step) + margin - low AS width
    FROM steps
    GROUP BY true_label
), bins AS (
    SELECT true_label, low, width, unnest(range(1, 13))::INT AS bin FROM ranges
)
SELECT true_label, bin,
       round((low + width * (bin - 1) / 12) / 10000, 9) AS bin_low,
       round((low + width * bin / 12) / 10000, 9) AS bin_high,
       count(*) FILTER (12 * (step - low) >= width * (bin - 1) AND (12 * (step - low) < width * bin OR bin = 12)) AS n
FROM bins JOIN steps USING (true_label)
GROUP BY true_label, bin, low, width
