"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` binds them to a folder
of tables.  Nothing else in the library imports this subpackage.
"""
