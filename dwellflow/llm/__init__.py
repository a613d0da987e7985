"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text``. Unless documented otherwise, each row is a
separate document, even if its ID is null or duplicated; null text is treated as empty; empty input produces empty
output; and extra columns, regardless of name, are ignored by reports and passed through by filters.
"""
