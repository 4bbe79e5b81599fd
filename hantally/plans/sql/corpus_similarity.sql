WITH counts AS MATERIALIZED (SELECT * FROM @corpus_counts() WHERE corpus IS NOT NULL),
sizes AS (SELECT corpus, count(*) AS size, sqrt(sum(cnt * cnt)) AS norm FROM counts GROUP BY corpus),
common AS (
    SELECT a.corpus AS one, b.corpus AS other, count(*) AS n, sum(a.cnt * b.cnt) AS dot
    FROM counts a JOIN counts b ON a.word = b.word AND a.corpus < b.corpus GROUP BY ALL
)
SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(n, 0) AS shared_words,
    shared_words / (a.size + b.size - shared_words) AS jaccard, coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM sizes a JOIN sizes b ON a.corpus < b.corpus LEFT JOIN common ON one = a.corpus AND other = b.corpus
