"""Operators that turn web pages and raw documents into training data for language models.

Unless documented otherwise, operators read the `doc_id` and `text` columns and follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Reports have one row per input row, so duplicate rows and null `doc_id` values are preserved.
  Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of name. Reports omit them, and functions that filter
  or repeat documents pass them through unchanged.
"""
