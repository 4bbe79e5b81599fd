"""Text preprocessing for language model training: filtering, deduplication, scoring, encoding and packing.

The operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and a null `doc_id` is a valid id that sorts last;
- every row is a separate document, even if it duplicates another row;
- extra columns never affect the result, and any that share a name with an output column are overwritten;
- empty input produces empty output.
"""
