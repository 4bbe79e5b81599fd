WITH counts AS (SELECT word, count(*) AS cnt FROM @all_tokens(corpus_lines) GROUP BY word)
SELECT word, coalesce(cnt, 0) AS removed_cnt, coalesce(cnt / (SELECT sum(cnt) FROM counts), 0) AS removed_share
FROM @words(stop_words) LEFT JOIN counts USING (word)
