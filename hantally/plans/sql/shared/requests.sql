-- The requests with their defaults filled in.
SELECT request_id, coalesce(doc, 'full') AS doc, coalesce(is_select_file, false) AS is_file,
    coalesce(word_length, 0) AS word_length, coalesce(is_asc, false) AS is_asc, coalesce(count_limit, 50) AS count_limit
FROM count_requests
