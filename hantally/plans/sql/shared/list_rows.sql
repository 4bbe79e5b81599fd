-- Every row of the three word lists, normalized.
SELECT dict_name, coalesce(@normalized(word), '') AS word
FROM (
    SELECT 'lexicon' AS dict_name, word FROM lexicon
    UNION ALL SELECT 'unit_words', word FROM unit_words
    UNION ALL SELECT 'stop_words', word FROM stop_words
)
