"""Operators that prepare text corpora for training language models. The rest of the library does not use them.

Documents are rows with ``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace.
"""
