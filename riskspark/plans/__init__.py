"""Batch jobs.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under the shared directory.
Each module has a ``*_sql.py`` counterpart with reference SQL that the tests compare against.
"""
