-- The number and share of reviews per star label.
-- uses: rating_labels
SELECT true_label, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS percent,
       row_number() OVER (ORDER BY count(*) DESC, label_id)::INT AS position
FROM rating_labels
WHERE true_label IS NOT NULL
GROUP BY true_label, label_id
