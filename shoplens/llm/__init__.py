"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a DataFrame interface; `queries` applies
them to the tables of a folder. Nothing else in the library depends on this
subpackage.
"""
