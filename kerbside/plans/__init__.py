"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``<job>.sql`` file alongside a job defines its result in plain SQL.
"""
