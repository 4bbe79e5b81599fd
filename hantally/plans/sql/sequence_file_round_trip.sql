SELECT word, try_cast(cnt AS INTEGER) AS cnt FROM @merged_partials() merged WHERE merged.cnt <= 2147483647
