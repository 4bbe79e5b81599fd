"""DataFrame transformations for tokenization, counting, ranking and frequency analysis."""
