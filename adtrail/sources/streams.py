"""Streaming sources: folders of Parquet files read with Structured Streaming's file source.

A folder of message files stands in for the topics during a replay (each file a slice
of the topics in time order); a folder of log-line files is the file stream of the log
collectors.  `glob` picks the files of one table when a folder holds several tables.
On a cluster with a Kafka connector, sources.messages.read_kafka_stream gives a
stream with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of `folder` matching `glob`, oldest files first."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, through the session's Hadoop file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table `<data_dir>/<table>.parquet` read as a stream: the folder of its files when
    it is a folder, else the single file picked from `data_dir`."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_dir(spark, path):
        return parquet_stream(spark, path, "*.parquet", max_files_per_trigger)
    return parquet_stream(spark, data_dir, f"{table}.parquet", max_files_per_trigger)
