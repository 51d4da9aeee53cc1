"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these conventions:

* Null text is treated as an empty string, and texts are never truncated.
* Reports have one row per input row, preserving duplicate rows and null ``doc_id`` values.
* Extra columns are ignored by reports and passed through unchanged by filters, regardless of name.
* Empty input produces an empty result with the usual schema.
"""
