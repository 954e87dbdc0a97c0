-- The three labels and their codes.
SELECT * FROM (VALUES ('Negative', 0), ('Neutral', 1), ('Positive', 2)) AS codes(label, label_id)
