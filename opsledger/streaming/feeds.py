"""Reading feeds as streams and running stream jobs to the end of the available data.

A feed is a folder of Parquet files that grows as files arrive. One table file can also be
streamed: its folder is watched with a file-name filter. Restarts resume from the
checkpoint: committed micro-batches are never read again, and a micro-batch that was cut
short is replayed and rewrites only its own output folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def read_feed(spark: SparkSession, path: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at `path` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows) and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
