"""Named queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the dataset. A query that runs a job operates on its own copy and writes the
job's tables, models and reports to ``work_dir``, or to a scratch directory if none is given.
"""
