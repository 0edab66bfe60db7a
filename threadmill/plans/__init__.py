"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame of its result.
Jobs that write tables write them under a new folder of the session's shared
``spark.checkpoint.dir`` and return what they read back."""
