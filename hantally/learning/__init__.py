"""Models trained on text: non-overlapping word counts, word boundaries, topics and word vectors."""
