"""File operations missing from the DataFrame API. Like Spark, they use the Hadoop FileSystem API."""

import re
from collections.abc import Container
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory. ``modified`` is in epoch seconds."""

    name: str
    path: str
    uri: str
    size: int
    modified: int


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        name
        for name in _get_file_names(spark, fs.listStatus(hadoop_path))
        if not is_hidden(name)
    )


def list_entries(
    spark: SparkSession, directory: str, exclude: Container[str] = ()
) -> list[FileEntry]:
    """List the non-hidden entries in a directory. Unlike Spark's readers, this includes empty files.

    Each entry costs several JVM calls; names in ``exclude`` are skipped before those calls are made.
    """
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(directory)
    statuses = fs.listStatus(hadoop_path)
    return [
        _status_to_entry(statuses[index], name, f"{directory}/{name}")
        for index, name in enumerate(_get_file_names(spark, statuses))
        if not is_hidden(name) and name not in exclude
    ]


def get_file_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the ``FileEntry`` for a single file."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(path)
    return _status_to_entry(fs.getFileStatus(hadoop_path), hadoop_path.getName(), path)


def is_hidden(name: str) -> bool:
    """Check whether Spark's readers ignore files with this name."""
    return name.startswith(("_", "."))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way in every process."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI for non-Hadoop libraries."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename atomically, failing if the destination exists."""
    fs, hadoop_path = resolve_path(spark, destination)
    if fs.exists(hadoop_path):
        raise FileExistsError(destination)
    # FileContext also fails if the destination is created concurrently; FileSystem would move the source into it.
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    no_options = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, "Options$Rename"), 0
    )
    file_context.rename(resolve_path(spark, source)[1], hadoop_path, no_options)


def _get_file_names(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Fetch a listing's file names from the JVM in bulk. NUL is a safe delimiter because paths can't contain it."""
    paths = _get_hadoop_class(spark, "FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def _status_to_entry(status: JavaObject, name: str, path: str) -> FileEntry:
    return FileEntry(
        name,
        path,
        status.getPath().toUri().toString(),
        status.getLen(),
        status.getModificationTime() // 1000,
    )


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
