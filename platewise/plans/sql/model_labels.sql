-- Each label once per lexicon model.
-- uses: label_codes
SELECT unnest(['valence', 'polarity']) AS model, label FROM label_codes
