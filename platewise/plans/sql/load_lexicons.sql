-- Every listed word with all its properties.
-- uses: word_senses
SELECT word, word IN (SELECT word FROM stop_words) AS is_stop, lemma, valence, role,
       round(polarity, 9) AS polarity, round(subjectivity, 9) AS subjectivity, round(intensity, 9) AS intensity,
       is_modifier
FROM (SELECT DISTINCT word FROM stop_words)
FULL JOIN lemmas USING (word)
FULL JOIN valence_lexicon USING (word)
FULL JOIN rule_words USING (word)
FULL JOIN word_senses USING (word)
