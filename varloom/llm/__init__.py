"""Operators that turn a text corpus into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- A null `doc_id` is preserved and sorts last.
- Duplicate rows each produce their own result. Empty input produces empty output.
- Other columns are never read. Added columns overwrite existing columns of the same name.

Nothing else in varloom depends on this package.
"""
