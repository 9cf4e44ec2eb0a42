"""Hadoop FileSystem helpers for paths on HDFS, an object store or a local disk."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Write options that make Spark create the success marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# File systems with atomic directory renames. Object stores copy the directory file by file.
ATOMIC_RENAME_SCHEMES = ("file", "hdfs")


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def try_atomic_rename(spark: SparkSession, folder: str, target: str) -> bool:
    """Rename `folder` if the rename is atomic and `target` does not exist. Return whether it was renamed."""
    (fs, source), (_, destination) = _locate(spark, folder), _locate(spark, target)
    is_safe = fs.getUri().getScheme() in ATOMIC_RENAME_SCHEMES and not fs.exists(
        destination
    )
    return is_safe and fs.rename(source, destination)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or directory at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def stamp(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory at `path` is rewritten or grows."""
    fs, hadoop_path = _locate(spark, path)
    return f"{path}:{size(spark, path)}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def list_file_metadata(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the name, size and modification time of each directory entry, or of the single file at `path`."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(
        (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
        for entry in entries
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve `path` to."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def warehouse_folder(spark: SparkSession) -> str:
    """Return the session's warehouse directory for managed tables."""
    return qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
