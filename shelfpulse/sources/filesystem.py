"""Path helpers built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_partition_columns(file_path: str) -> list[str]:
    """Extract the Hive-style partition column names from ``file_path``."""
    return re.findall("/([^/=]+)=", file_path)


def get_stored_columns(df: DataFrame) -> list[str]:
    """Return the physical and partition columns of the first file in a Parquet scan.

    Schema inference would give the same result, but it lists all files again and triggers a Spark job.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if len(files) == 0:
        return df.columns
    path = unquote(files[0])
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(fs.getConf(), hadoop_path).getFileMetaData().getSchema()
    return [
        *map(schema.getFieldName, range(schema.getFieldCount())),
        *get_partition_columns(path),
    ]
