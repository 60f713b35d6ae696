"""Batch jobs.

Each job has a DataFrame transformation containing the logic, followed by a ``(spark, data_dir)``
entry point that runs it on the tables in a data folder. Jobs that write output also accept
``output_dir``, which defaults to a new path in the shared folder.
"""
