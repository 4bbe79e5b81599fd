SELECT dict_name, word, n_rows,
    CASE WHEN word = '' THEN 'empty'
        WHEN dict_name = 'stop_words' THEN 'ok'
        WHEN word NOT IN (FROM @entries(lexicon) UNION FROM @entries(unit_words)) THEN 'unusable'
        WHEN word IN @words(stop_words) THEN 'stopped'
        ELSE 'ok' END AS status
FROM (SELECT dict_name, word, count(*) AS n_rows FROM @list_rows() GROUP BY ALL)
