-- Per-label measures with their summary lines.
-- uses: lexicon_label_measures, lexicon_model_metrics
SELECT model, label AS line, "precision", recall, f1, support FROM lexicon_label_measures
UNION ALL
SELECT model, 'macro', coalesce(avg(COLUMNS('precision|recall|f1')) FILTER (support + given > 0), 0),
       sum(support)::BIGINT
FROM lexicon_label_measures
GROUP BY model
UNION ALL
SELECT model, 'weighted', weighted_precision, weighted_recall, weighted_f1, n FROM lexicon_model_metrics
UNION ALL
SELECT model, 'accuracy', NULL, NULL, accuracy, n FROM lexicon_model_metrics
