"""Image files on storage.

``binary_file_scan`` gives the uploaded-files layout the image jobs read
(path, modificationTime, length, content).  ``image_scan`` uses Spark's image
source, which decodes in the JVM; its pixel bytes are BGR(A), and a file that
does not decode becomes a row with height -1 when ``drop_invalid`` is false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def binary_file_scan(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def image_scan(spark: SparkSession, path: str, drop_invalid: bool = False) -> DataFrame:
    """origin, height, width, nChannels, mode, data (BGR bytes) per file."""
    return spark.read.format("image").option("dropInvalid", drop_invalid).load(path).select("image.*")
