"""Operators that prepare a text corpus for training language models.

A documents DataFrame has the columns ``doc_id`` (long) and ``text`` (string). Unless documented
otherwise, an operator returns one row per input row, with all input columns plus its output
columns. Output columns overwrite input columns of the same name; no other names are reserved.
"""
