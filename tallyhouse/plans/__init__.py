"""Predefined queries and jobs. Each takes a SparkSession and the directory containing the input tables.

Jobs that write take an ``output`` directory, which defaults to a path under ``spark.checkpoint.dir``. Each
module has a companion ``<module>_sql`` with the reference SQL that the tests compare its results against.
"""
