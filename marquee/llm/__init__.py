"""Operators for preparing large text corpora for language-model training.

Each module holds one operator that takes a DataFrame of documents (``doc_id``,
``text`` and any further columns) plus a ``*_job(spark, base_dir)`` function that
applies it to the ``documents`` table of a folder.  Python code in these
modules runs inside tasks on Arrow batches; Spark does the partitioning,
shuffling and storing.
"""
