WITH files AS @file_texts(text_files),
counts AS MATERIALIZED (SELECT file_path, word, count(*) AS cnt FROM @tokens(files) GROUP BY ALL),
scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT file_path) FROM counts) / n_files) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts)
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY round(score, 6) DESC, word) AS rank_no, word, cnt, n_files, score
FROM scored WHERE score > 0 QUALIFY rank_no <= 10
