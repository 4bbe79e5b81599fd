-- The well-formed lines of the saved listings.
WITH split AS (
    SELECT run_id, line_no, CASE layout
        WHEN 'tuple' THEN regexp_extract(body, '(?s)^\((.+),([0-9]+)\)$', ['word', 'digits'])
        WHEN 'colon' THEN regexp_extract(body, '(?s)^(.+):([0-9]+)$', ['word', 'digits'])
        WHEN 'tsv' THEN {'word': regexp_extract(body, '(?s)^[0-9]+\t(.+)$', 1), 'digits': regexp_extract(body, '(?s)^([0-9]+)\t.', 1)}
    END AS parts
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS body FROM saved_listings)
)
SELECT run_id, line_no, parts.word AS word, try_cast(parts.digits AS INTEGER)::BIGINT AS cnt FROM split WHERE cnt IS NOT NULL
