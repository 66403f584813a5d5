"""Corpus preprocessing for language-model training: extraction, deduplication, scoring, mixing and encoding.

Unless documented otherwise, operators take *documents*: rows with an integer ``doc_id`` and a string ``text``.
All operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Documents are ordered by id, nulls last. Different texts with the same id are separate documents,
  ordered by a 64-bit hash of the text. Duplicate rows (same id and text) get the same result.
- Empty input produces an empty result with the usual output schema.
"""
