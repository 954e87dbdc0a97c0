-- The area under each one-against-rest ROC curve, from rank sums.
-- uses: lexicon_verdicts, model_labels
WITH cases AS (
    SELECT model, label, actual,
           CASE label WHEN 'Positive' THEN score WHEN 'Negative' THEN -score ELSE -abs(score) END AS evidence
    FROM model_labels LEFT JOIN lexicon_verdicts USING (model)
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM cases
    WINDOW rising AS (PARTITION BY model, label ORDER BY evidence)
)
SELECT model, label, count(*) FILTER (actual = label) AS n_label, count(*) FILTER (actual <> label) AS n_other,
       (sum(mean_rank) FILTER (actual = label) - n_label * (n_label + 1) / 2) / nullif(n_label * n_other, 0) AS auc
FROM ranked
GROUP BY model, label
