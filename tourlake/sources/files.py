"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


@cache
def _path_class(jvm: JVMView):
    return getattr(jvm, "org.apache.hadoop.fs.Path")


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entry(status) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as reported by a file scan."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        _path_class(spark._jvm)(file_system.makeQualified(hadoop_path).toString())
        .toUri()
        .toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the metadata for ``path``. Raises ``FileNotFoundError`` if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return _entry(file_system.getFileStatus(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return a folder's entries sorted by name, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(_entry(status) for status in file_system.listStatus(hadoop_path))


def read_start(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails if the path already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if the target already exists."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
