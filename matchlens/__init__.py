"""League match analytics on Spark.

Every operator takes and returns lazy Spark DataFrames; nothing is collected
to the driver.  The package is laid out as:

* ``sources``   – readers for the match tables, the raw CSV feed and crest files
* ``functions`` – column expressions (name cleaning, results, points, formats)
* ``operators`` – DataFrame -> DataFrame transformations (reshape, aggregates,
  standings, ratings, data quality, crests)
* ``plans``     – ready-made jobs of ``(spark, data_dir)`` that load the tables
  and run one analysis end to end
* ``streaming`` – Structured Streaming jobs that keep tables current as
  deliveries arrive
"""

__version__ = "0.1.0"
