"""Column expressions: character classes, normalization, token patterns and listing formats."""
