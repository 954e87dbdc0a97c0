-- Each lexicon model's accuracy per UTC day of posting.
-- uses: lexicon_verdicts
SELECT make_timestamp(epoch_us(posted_at))::DATE AS posted_day, model, count(*) AS n,
       count(*) FILTER (actual = predicted) AS correct, correct / n AS accuracy
FROM lexicon_verdicts JOIN reviews USING (review_id)
WHERE posted_at IS NOT NULL
GROUP BY posted_day, model
