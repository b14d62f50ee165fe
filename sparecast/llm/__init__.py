"""Corpus preprocessing for language-model training: scoring, filtering, deduplication, sanitisation and encoding.

Most operators take a DataFrame of documents and read its `doc_id` and `text` columns. All other columns are ignored,
regardless of name, unless listed in the `carry` argument. If a pass-through column and an output column share a name,
the output column takes precedence. Empty input produces empty output.
"""
