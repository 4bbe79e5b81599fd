WITH ranked AS MATERIALIZED (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY cnt DESC) AS place FROM @run_counts()),
pairs AS (
    SELECT run_id AS later, lag(run_id) OVER (ORDER BY run_id) AS earlier
    FROM (SELECT DISTINCT run_id FROM saved_listings) QUALIFY earlier IS NOT NULL
),
old AS (SELECT * FROM pairs JOIN ranked ON run_id = earlier),
new AS (SELECT * FROM pairs JOIN ranked ON run_id = later)
SELECT later AS run_id, word, earlier AS previous_run_id,
    old.cnt AS cnt_before, new.cnt AS cnt_after, old.place AS rank_before, new.place AS rank_after
FROM old FULL JOIN new USING (later, earlier, word)
WHERE old.cnt IS DISTINCT FROM new.cnt OR old.place IS DISTINCT FROM new.place
