-- Each opinion phrase with its polarity and subjectivity.
-- uses: unrounded_phrases
SELECT * REPLACE (round(polarity, 9) AS polarity, round(subjectivity, 9) AS subjectivity) FROM unrounded_phrases
