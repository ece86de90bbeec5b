"""File operations missing from the DataFrame API, built on Hadoop FileSystem to support any path Spark can use."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
    return bool(glob(spark, path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URI of every file and directory matching ``pattern``."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file at or under ``path``, or None, without listing the rest."""
    for match in glob(spark, path):
        fs, hadoop_path = _resolve_filesystem(spark, match)
        file_iterator = fs.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read an entire UTF-8 file into memory. Intended for small files."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = False
) -> None:
    """Write a UTF-8 file. Fails if the file exists, unless ``overwrite`` is set."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory in ``parent``. Only that directory is deleted when the application exits."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
