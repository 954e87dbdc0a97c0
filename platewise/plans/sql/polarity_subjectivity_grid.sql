-- Reviews per star label and cell of polarity and subjectivity.
-- uses: polarity_scores
SELECT true_label,
       least(floor(10 * polarity::DECIMAL(12, 9)), 9)::INT AS polarity_cell,
       least(floor(10 * subjectivity::DECIMAL(12, 9)), 9)::INT AS subjectivity_cell,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY true_label) AS share
FROM polarity_scores
WHERE true_label IS NOT NULL
GROUP BY true_label, polarity_cell, subjectivity_cell
