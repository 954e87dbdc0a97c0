-- Five unshuffled folds that keep the labels' shares.
-- uses: rating_labels
WITH placed AS (
    SELECT review_id, true_label, row_number() OVER (PARTITION BY true_label ORDER BY review_id) AS place,
           min(review_id) OVER (PARTITION BY true_label) AS label_start
    FROM rating_labels
    WHERE true_label IS NOT NULL
), dealt AS (
    SELECT true_label, ((row_number() OVER (ORDER BY label_start, review_id) - 1) % 5 + 1)::INT AS fold FROM placed
), seats AS (
    SELECT true_label, fold, row_number() OVER (PARTITION BY true_label ORDER BY fold) AS place FROM dealt
)
SELECT review_id, true_label, fold FROM placed JOIN seats USING (true_label, place)
