"""Files and folders on any file system that Spark reaches (local, HDFS or an object store)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def size_of(spark: SparkSession, path: str) -> int | None:
    """Bytes in a file or folder; None if there is none."""
    fs, p = filesystem(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else None


def content_tag(spark: SparkSession, pattern: str) -> str:
    """A short tag of the names, sizes and times of the files matching ``pattern``; it changes when they do."""
    fs, p = filesystem(spark, pattern)
    digest = hashlib.sha1()
    for match in fs.globStatus(p) or []:
        for f in fs.listStatus(match.getPath()):
            digest.update(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}\n".encode())
    return digest.hexdigest()[:12]
