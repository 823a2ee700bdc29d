"""File helpers built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    # Using the fully qualified class name avoids a Py4J lookup for each package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file in `directory`, or None. Ignores markers and checksums."""
    fs, hadoop_path = resolve_path(spark, directory)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return next(
        (f"{directory}/{name}" for name in names if not name.startswith(("_", "."))),
        None,
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]
