-- The frequency table of each saved run.
SELECT run_id, word, sum(cnt)::BIGINT AS cnt FROM @listed() GROUP BY ALL
