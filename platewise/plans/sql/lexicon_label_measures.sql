-- Precision, recall and F1 per lexicon model and label.
-- uses: lexicon_verdicts, model_labels
SELECT model, label,
       count(*) FILTER (actual = label) AS support,
       count(*) FILTER (predicted = label) AS given,
       count(*) FILTER (actual = label AND predicted = label) AS correct,
       correct / greatest(given, 1) AS "precision",
       correct / greatest(support, 1) AS recall,
       2 * correct / greatest(given + support, 1) AS f1
FROM model_labels LEFT JOIN lexicon_verdicts USING (model)
GROUP BY model, label
