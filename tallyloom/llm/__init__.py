"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators read a
corpus from the ``doc_id`` and ``text`` columns, process each text without truncation, treat null
text as empty, and return an empty result for an empty input. Additional columns are passed through
unchanged by operators that return the input rows, and ignored by the others.
"""
