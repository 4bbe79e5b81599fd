WITH known AS (SELECT DISTINCT is_file, unnest(docs) AS doc, true AS has_input FROM @request_inputs()),
sized AS (
    SELECT request_id,
        CASE WHEN word_length < 0 THEN 'bad_length' WHEN count_limit < 0 THEN 'bad_limit' WHEN has_input IS NULL THEN 'no_input' END AS rejection,
        coalesce(sum(cnt), 0)::BIGINT AS n_tokens,
        count(word) FILTER (word_length IN (0, length(word))) AS n_words
    FROM @requests() LEFT JOIN known USING (is_file, doc) LEFT JOIN @request_counts() USING (is_file, doc)
    GROUP BY ALL
)
SELECT request_id, coalesce(rejection, if(n_words = 0, 'empty', 'ok')) AS status,
    if(rejection IS NULL, n_tokens, NULL) AS token_total, if(rejection IS NULL, n_words, NULL) AS vocabulary_size
FROM sized
