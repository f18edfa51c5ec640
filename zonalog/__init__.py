"""Publish, archive and analyse streams of person records on Spark.

``functions``  column expressions: routing, JSON, CSV and SQL text, timestamps, monetary amounts
``operators``  DataFrame-to-DataFrame transformations with no I/O
``sources``    message logs (Kafka or a folder), stored tables and archive file formats
``streaming``  the producer, the archiver and the live result tables
``plans``      named jobs that take a SparkSession and a data folder and return a result
"""

__version__ = "0.1.0"
