"""Operators that prepare a text corpus for language model training.

Every operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns. Other columns do
not affect processing, regardless of their names. Each module also provides a ``(spark, data_dir)``
job that applies its operator to the ``documents`` table. Nothing else in the library imports this
subpackage.
"""
