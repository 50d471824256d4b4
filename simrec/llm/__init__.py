"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Every input row is processed, including duplicate rows and rows with null or duplicate ids.
- Reports have a fixed schema and ignore extra input columns, regardless of their names. Filters
  and text transformations preserve the input columns.
- Empty input yields empty output.
"""
