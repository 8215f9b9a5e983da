"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``jobs`` applies them to the tables ``documents``, ``pages``
and ``labels``. Nothing else in the library depends on this subpackage.
"""
