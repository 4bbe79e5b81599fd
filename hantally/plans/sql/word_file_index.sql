WITH lines AS (
    SELECT file_path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS text
    FROM (SELECT file_path, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM @file_texts(text_files))
)
SELECT word, file_path, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos FROM @tokens(lines) GROUP BY ALL
