"""Preparation of text corpora for training language models.

Each module holds one operator as functions of DataFrames, plus a thin query
of ``(spark, source)`` over the tables ``documents``, ``labels``,
``conversations`` and ``embeddings`` in the folder ``source``. Nothing else in
the package depends on this subpackage.
"""
