SELECT word, cnt FROM @merged_partials()
