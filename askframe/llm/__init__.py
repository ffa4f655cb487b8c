"""Prepare training data for language models: filter, deduplicate, mix, tokenize and search a corpus.

Operators expect `doc_id` and `text` columns unless documented otherwise. Operators that add columns preserve the input
columns, overwriting only those that share a name with an output column. Nothing else in askframe imports this package.
"""
