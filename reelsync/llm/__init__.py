"""Operators that prepare a text corpus for training a language model.

Each takes DataFrames and returns DataFrames. A corpus needs a ``doc_id`` (bigint) and a ``text``
column. ``jobs`` applies the operators to a folder of tables. Nothing else in the library depends
on this subpackage.
"""
