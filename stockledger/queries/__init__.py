"""Named queries and jobs. Each takes a SparkSession and the input data folder, and returns a DataFrame.

Jobs that write output accept ``out_dir``, which defaults to a scratch folder kept for the lifetime of the application.
"""
