"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that publish tables, files or models also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. If a job can be expressed in plain SQL, ``sql/`` contains
a reference query with the same name, and the tests check the job's output against it.
"""
