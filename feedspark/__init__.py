"""feedspark: API-to-table ingestion, search-trend analytics and batch image
labelling on Apache Spark.

The package turns landed web-API responses (air-quality readings, search-trend
answers), raw search logs, uploaded image files and web-form submissions into
tables, using only the DataFrame, Spark SQL and Structured Streaming APIs.

Layout:

* ``functions``  column expressions (time parsing, numbers, keywords, text)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers and writers (Parquet tables, REST, JDBC, image files)
* ``plans``      the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
