WITH lexicon AS (SELECT '' AS word), unit_words AS (SELECT '' AS word)
SELECT lang, word, count(*) AS cnt FROM @all_tokens(documents) GROUP BY ALL
