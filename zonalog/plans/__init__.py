"""Named jobs that run against a data directory.

Every job takes a SparkSession and the directory containing the tables defined in ``zonalog.sources.tables``, and
returns a DataFrame. Jobs that write data also take an ``output`` directory, which defaults to a new one under the
cluster's shared directory. Streaming jobs process all available input and then stop; rerunning one with the same
``output`` resumes where it left off.
"""
