"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- Every input row is returned with its other columns. Results are added in one new column, which
  replaces any input column of the same name.
- Rows with the same id and text are duplicates of one document and get the same results.
- "Earlier" means a smaller id. Null ids sort first, and ties are broken by a hash of the text.
"""
