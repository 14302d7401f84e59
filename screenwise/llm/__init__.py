"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  A document is a row with a
``doc_id`` and a ``text``; further columns are ignored unless a function says
that it keeps them.  :mod:`screenwise.llm.queries` applies each operator to the
tables of a folder.
"""
