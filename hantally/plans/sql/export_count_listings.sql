SELECT unnest(['tuple', 'tsv', 'colon']) AS layout, line_no,
    unnest(['(' || word || ',' || cnt || ')', cnt || chr(9) || word, word || ':' || cnt]) AS line_text
FROM (SELECT *, row_number() OVER (ORDER BY cnt DESC, word) AS line_no FROM @merged_partials() WHERE NOT regexp_matches(word, '[\r\n]'))
