"""Corpus operators for training data: identification, scoring, counting, deduplication, mixing.

Every operator is a function on DataFrames with an explicit id and text column;
``queries`` applies them to the standard tables. Nothing outside this
subpackage depends on it.
"""
