"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have the columns ``doc_id`` (an integer) and ``text``.
- Row-level operators preserve every input row and column and add their own columns, overwriting
  input columns of the same name.
- Cross-document operators return one row per id and no other input columns. They drop rows with a
  null id and treat rows with the same id as one document.
"""
