-- Accuracy and support-weighted measures per lexicon model.
-- uses: lexicon_label_measures
SELECT model, sum(support)::BIGINT AS n, sum(correct) / greatest(n, 1) AS accuracy,
       sum("precision" * support) / greatest(n, 1) AS weighted_precision,
       sum(recall * support) / greatest(n, 1) AS weighted_recall,
       sum(f1 * support) / greatest(n, 1) AS weighted_f1
FROM lexicon_label_measures
GROUP BY model
