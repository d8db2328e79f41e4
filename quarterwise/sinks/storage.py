"""File-system steps on the cluster's shared storage, through Hadoop's FileSystem.

Paths may be local, ``hdfs://``, ``s3a://`` or any scheme the session's
Hadoop configuration knows, so these helpers go through the JVM's
``FileSystem`` rather than Python's ``os``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Rename a file or folder; fails if the store does not."""
    fs, p = _fs(spark, path)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not rename {path} to {new}")


def session_location(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint or warehouse folder.

    Used when a caller gives no output location; it is never a
    machine-local temporary folder unless the session is configured so.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or default_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/quarterwise-{name}-{uuid.uuid4().hex[:12]}"


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def default_checkpoint_dir(spark: SparkSession) -> str:
    """The folder used when the session names no ``spark.checkpoint.dir``: one under the warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
