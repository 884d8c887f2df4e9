"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.rename(hadoop_path, resolve(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")
