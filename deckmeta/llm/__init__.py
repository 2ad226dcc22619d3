"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. All document operators follow these conventions:

- They read ``doc_id`` and ``text``, and return one row per input row with their output columns added.
- Other columns pass through. An output column overwrites an input column of the same name, and if column names
  are duplicated, only the first column is kept.
- Rows with the same ID and text get identical results. Null IDs sort last.
- Null text is treated as empty, text is never truncated, and an empty DataFrame yields an empty result.
"""
