-- Star labels against each lexicon model's labels.
-- uses: lexicon_verdicts, model_labels
SELECT model, actual, predicted, count(review_id) AS n
FROM (SELECT model, label AS actual, unnest(['Negative', 'Neutral', 'Positive']) AS predicted FROM model_labels)
LEFT JOIN lexicon_verdicts USING (model, actual, predicted)
GROUP BY ALL
