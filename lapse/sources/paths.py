"""File-system operations through the cluster's Hadoop file system.

Used for names, small records and clearing up only; table data is always read and
written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (local, HDFS or object store alike)."""
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Publish a small text file whole: written under a hidden name, then renamed.

    Readers that skip names starting with ``.`` never see a partial file, and
    an existing file of that name is never replaced.
    """
    fs, target = _fs(spark, f"{folder}/{name}")
    _, hidden = _fs(spark, f"{folder}/.{name}.tmp")
    stream = fs.create(hidden, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(hidden, target):
        fs.delete(hidden, False)
        raise FileExistsError(f"{folder}/{name} already exists")


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of all visible files and folders in ``folder``; none if it does not exist."""
    fs, hadoop_folder = _fs(spark, folder)
    if not fs.exists(hadoop_folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_folder)]
    return sorted(name for name in names if not name.startswith("."))


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hadoop_path = _fs(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder and all in it. Only for folders that the same run has written."""
    fs, hadoop_folder = _fs(spark, folder)
    fs.delete(hadoop_folder, True)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and folder, the same from wherever it is read."""
    fs, hadoop_path = _fs(spark, path)
    return fs.makeQualified(hadoop_path).toString()
