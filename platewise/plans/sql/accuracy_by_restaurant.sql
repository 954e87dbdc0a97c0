-- Each lexicon model's errors per restaurant. The labels sort alphabetically from worst to best.
-- uses: lexicon_verdicts
SELECT model, restaurant, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
       avg(if(actual = predicted, 2 * support / (given + support), 0)) AS weighted_f1,
       count(*) FILTER (predicted > actual) AS too_kind, count(*) FILTER (predicted < actual) AS too_harsh
FROM (
    SELECT model, restaurant, actual, predicted, count(*) OVER (PARTITION BY model, restaurant, actual) AS support,
           count(*) OVER (PARTITION BY model, restaurant, predicted) AS given
    FROM lexicon_verdicts JOIN reviews USING (review_id)
    WHERE restaurant IS NOT NULL
)
GROUP BY model, restaurant
