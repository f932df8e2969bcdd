"""Predefined batch jobs and reports.

Each takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that also
write tables take an ``output_dir``, which defaults to the session's scratch space.
"""
