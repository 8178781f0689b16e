"""Ready-to-run jobs. Each takes a SparkSession and a source directory and returns a DataFrame.

Jobs that write tables also accept an output location. It defaults to a new directory under
``spark.checkpoint.dir``, which exists for the lifetime of the application.

Terminology used in the docstrings: *unique* rows have no duplicate and retain their missing values.
*Clean* rows have no duplicate and have their missing values filled. A *valid* date is a calendar
date from 1900 to 2100 formatted exactly as ``YYYY-MM-DD``.
"""
