-- Each polarity word with the means over its senses.
SELECT word, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity, avg(intensity) AS intensity,
       bool_or(is_modifier) AS is_modifier
FROM polarity_lexicon
GROUP BY word
